-- One row per code point of every clean body, with its 0-based position.
SELECT shard, line_no, unnest(toks) AS token, unnest(range(len(toks))) AS pos
FROM (SELECT shard, line_no, regexp_extract_all(body, '(?s).') AS toks FROM ({clean}))
