-- Latest non-null version of every (shard, line_no), one trailing CR removed.
SELECT shard, line_no, regexp_replace(arg_max(line, (loaded_at, line_id)), '\r$', '') AS line
FROM verse_lines WHERE line IS NOT NULL GROUP BY shard, line_no
