SELECT shard, line_no, regexp_extract_all(body, '(?s).') AS tokens FROM ({clean})
