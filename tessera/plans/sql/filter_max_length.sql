SELECT shard, line_no, body FROM ({clean})
