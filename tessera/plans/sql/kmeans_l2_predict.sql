WITH v AS (SELECT vec_id, features FROM labeled_vectors
           WHERE features IS NOT NULL AND len(features) = 4
             AND NOT list_bool_or(list_transform(features, lambda e: e IS NULL OR isnan(e)))),
c AS (SELECT (row_number() OVER (ORDER BY vec_id) - 1)::INT AS cluster_id, features AS c
      FROM (SELECT * FROM v ORDER BY vec_id LIMIT 3)),
d AS (SELECT v.vec_id, c.cluster_id,
             (v.features[1] - c.c[1]) * (v.features[1] - c.c[1]) + (v.features[2] - c.c[2]) * (v.features[2] - c.c[2])
           + (v.features[3] - c.c[3]) * (v.features[3] - c.c[3]) + (v.features[4] - c.c[4]) * (v.features[4] - c.c[4]) AS sq_distance
      FROM v, c)
SELECT vec_id, arg_min(cluster_id, (sq_distance, cluster_id)) AS cluster_id, min(sq_distance) AS sq_distance
FROM d GROUP BY vec_id
