WITH s AS ({scaled}),
c AS (SELECT (row_number() OVER (ORDER BY measure_id) - 1)::INT AS cluster_id, sh AS ch, sw AS cw
      FROM (SELECT * FROM s ORDER BY measure_id LIMIT 3)),
d AS (SELECT s.measure_id, s.sh, s.sw, c.cluster_id, abs(s.sh - c.ch) + abs(s.sw - c.cw) AS distance FROM s, c),
a AS (SELECT measure_id, any_value(sh) AS sh, any_value(sw) AS sw, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id
      FROM d GROUP BY measure_id),
g AS (SELECT cluster_id, count(*) AS size, round(avg(sh), 9) AS mh, round(avg(sw), 9) AS mw FROM a GROUP BY cluster_id)
SELECT c.cluster_id, coalesce(g.size, 0) AS size,
       CASE WHEN g.size IS NULL THEN [c.ch, c.cw] ELSE [g.mh, g.mw] END AS center,
       CASE WHEN g.size IS NULL THEN false ELSE NOT (g.mh = c.ch AND g.mw = c.cw) END AS moved
FROM c LEFT JOIN g USING (cluster_id)
