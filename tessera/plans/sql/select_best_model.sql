WITH e AS ({encoded}), vs AS (SELECT count(*) AS v FROM ({vocab})),
pos AS (SELECT ids, unnest(range(1, len(ids))) AS j FROM e),
t AS (SELECT o.n, list_transform(range(j - o.n + 1, j), lambda i: CASE WHEN i < 0 THEN 2 ELSE ids[i + 1] END) AS context,
             ids[j + 1] AS token_id
      FROM pos, (SELECT unnest([1, 2, 3, 4]) AS n) o),
c AS (SELECT n, context, token_id, count(*) AS cnt FROM t GROUP BY ALL),
ct AS (SELECT *, sum(cnt) OVER (PARTITION BY n, context) AS tot FROM c),
l AS (SELECT n::INT AS n, sum(cnt * -ln((cnt + 1) / (tot + (SELECT v FROM vs)))) / sum(cnt) AS loss FROM ct GROUP BY n)
SELECT n, loss, row_number() OVER (ORDER BY loss, n DESC) = 1 AS best FROM l
