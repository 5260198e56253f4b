-- Hosts from addresses, then the number of hosts that hold each line.
WITH p AS MATERIALIZED (
  SELECT page_id, text, nullif(lower(regexp_replace(regexp_replace(
    regexp_extract(url, '(?i)^https?://([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', '')), '') AS host FROM page_texts),
o AS MATERIALIZED (
  SELECT page_id, host, line FROM (
    SELECT page_id, host, trim(unnest(string_split(text, chr(10))), concat(' ', chr(9), chr(13), chr(160), chr(12288))) AS line FROM p)
  WHERE line <> ''),
s AS (SELECT line, count(DISTINCT host) AS spread FROM o GROUP BY line),
c AS (SELECT page_id, count(*) AS lines, count(*) FILTER (WHERE spread >= 2) AS shared_lines, max(spread) AS max_spread
      FROM o JOIN s USING (line) GROUP BY page_id)
SELECT page_id, host, coalesce(lines, 0) AS lines, coalesce(shared_lines, 0) AS shared_lines, coalesce(max_spread, 0) AS max_spread
FROM p LEFT JOIN c USING (page_id)
