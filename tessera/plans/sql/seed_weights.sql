WITH s AS ({scaled}),
c AS (SELECT * FROM s ORDER BY measure_id LIMIT 1),
d AS (SELECT s.measure_id, abs(s.sh - c.sh) + abs(s.sw - c.sw) AS distance FROM s, c WHERE s.measure_id <> c.measure_id)
SELECT measure_id, distance, distance / sum(distance) OVER () AS weight FROM d
