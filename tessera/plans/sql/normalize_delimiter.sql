SELECT shard, line_no, replace(line, '：', ':') AS line FROM ({corpus})
