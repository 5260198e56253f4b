SELECT shard, line_no, line FROM (SELECT shard, line_no, replace(line, '：', ':') AS line FROM ({corpus}))
WHERE length(line) - length(replace(line, ':', '')) = 1
