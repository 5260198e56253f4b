WITH e AS ({encoded}),
u AS (SELECT shard, line_no, unnest(ids) AS token_id, unnest(range(len(ids))) AS pos FROM e)
SELECT e.shard, e.line_no,
       coalesce(string_agg(v.token, '' ORDER BY u.pos) FILTER (WHERE u.token_id NOT IN (2, 3)), '') AS text
FROM e LEFT JOIN u USING (shard, line_no) LEFT JOIN ({vocab}) v USING (token_id)
GROUP BY e.shard, e.line_no
