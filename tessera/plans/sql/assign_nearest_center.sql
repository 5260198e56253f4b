WITH s AS ({scaled}),
c AS (SELECT (row_number() OVER (ORDER BY measure_id) - 1)::INT AS cluster_id, sh AS ch, sw AS cw
      FROM (SELECT * FROM s ORDER BY measure_id LIMIT 3)),
d AS (SELECT s.measure_id, c.cluster_id, abs(s.sh - c.ch) + abs(s.sw - c.cw) AS distance FROM s, c)
SELECT measure_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id, min(distance) AS distance
FROM d GROUP BY measure_id
