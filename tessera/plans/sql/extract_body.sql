SELECT shard, line_no, split_part(line, ':', 1) AS title, split_part(line, ':', 2) AS body
FROM (SELECT shard, line_no, replace(line, '：', ':') AS line FROM ({corpus}))
WHERE length(line) - length(replace(line, ':', '')) = 1
