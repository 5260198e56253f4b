WITH s AS ({scaled})
SELECT (row_number() OVER (ORDER BY u, measure_id) - 1)::INT AS cluster_id, measure_id, [sh, sw] AS center
FROM (SELECT *, ((('0x' || substr(md5('1:init:' || measure_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS u FROM s)
ORDER BY u, measure_id LIMIT 3
