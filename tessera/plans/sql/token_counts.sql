-- Count and first appearance of every character of the clean corpus.
SELECT token, count(*) AS freq,
       arg_min(shard, (shard, line_no, pos)) AS first_shard,
       arg_min(line_no, (shard, line_no, pos))::INT AS first_line_no,
       arg_min(pos, (shard, line_no, pos))::INT AS first_pos
FROM ({occurrences}) GROUP BY token
