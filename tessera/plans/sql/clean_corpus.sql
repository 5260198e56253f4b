-- Bodies of single-colon lines without blocklisted substrings, at most 61 code points.
SELECT shard, line_no, body FROM (
  SELECT shard, line_no, split_part(line, ':', 2) AS body
  FROM (SELECT shard, line_no, replace(line, '：', ':') AS line FROM ({corpus}))
  WHERE length(line) - length(replace(line, ':', '')) = 1)
WHERE NOT (contains(body, '（') OR contains(body, '）') OR contains(body, '(') OR contains(body, ')')
        OR contains(body, '__') OR contains(body, '《') OR contains(body, '》') OR contains(body, '【')
        OR contains(body, '】') OR contains(body, '[') OR contains(body, ']'))
  AND length(body) <= 61
