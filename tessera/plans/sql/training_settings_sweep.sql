-- Bodies are cleaned as for the clean corpus, with their length left open, then counted for each setting.
WITH b AS MATERIALIZED (
  SELECT split_part(line, ':', 2) AS body FROM (SELECT replace(line, '：', ':') AS line FROM ({corpus}))
  WHERE length(line) - length(replace(line, ':', '')) = 1
    AND NOT regexp_matches(split_part(line, ':', 2), '[（）()《》【】\[\]]|__')),
l AS (SELECT unnest([32, 64, 128, 256]) AS max_len),
m AS (SELECT unnest([1, 2, 4, 8, 16, 32]) AS min_count),
f AS (SELECT max_len, token, count(*) AS freq
      FROM (SELECT max_len, unnest(regexp_extract_all(body, '(?s).')) AS token FROM b JOIN l ON length(body) <= max_len - 3) GROUP BY ALL)
SELECT max_len, min_count, (SELECT count(*) FROM b WHERE length(body) <= max_len - 3) AS sequences,
       (4 + (SELECT count(*) FROM f WHERE f.max_len = l.max_len AND freq >= min_count))::INT AS vocab_size,
       (SELECT coalesce(sum(freq), 0) FROM f WHERE f.max_len = l.max_len)::BIGINT AS characters,
       (SELECT coalesce(sum(freq), 0) FROM f WHERE f.max_len = l.max_len AND freq < min_count)::BIGINT AS unknown
FROM l, m
