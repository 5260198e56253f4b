WITH r AS (
  SELECT *, max(CASE WHEN line IS NOT NULL THEN (loaded_at, line_id) END) OVER (PARTITION BY shard, line_no) AS chosen,
         replace(regexp_replace(line, '\r$', ''), '：', ':') AS norm
  FROM verse_lines),
b AS (SELECT *, length(norm) - length(replace(norm, ':', '')) AS colons, split_part(norm, ':', 2) AS body FROM r)
SELECT reason, count(*) AS n FROM (
  SELECT CASE WHEN line IS NULL THEN 'null_line'
              WHEN (loaded_at, line_id) <> chosen THEN 'superseded'
              WHEN colons = 0 THEN 'no_colon'
              WHEN colons > 1 THEN 'extra_colon'
              WHEN contains(body, '（') OR contains(body, '）') OR contains(body, '(') OR contains(body, ')')
                OR contains(body, '__') OR contains(body, '《') OR contains(body, '》') OR contains(body, '【')
                OR contains(body, '】') OR contains(body, '[') OR contains(body, ']') THEN 'blocklist'
              WHEN length(body) > 61 THEN 'too_long'
              ELSE 'kept' END AS reason
  FROM b)
GROUP BY reason
