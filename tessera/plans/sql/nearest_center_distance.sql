WITH s AS ({scaled}),
c AS (SELECT * FROM s ORDER BY measure_id LIMIT 2)
SELECT s.measure_id, min(abs(s.sh - c.sh) + abs(s.sw - c.sw)) AS distance
FROM s, c WHERE s.measure_id NOT IN (SELECT measure_id FROM c)
GROUP BY s.measure_id
