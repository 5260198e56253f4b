-- Order-2 counts: every position j >= 1 of an encoded body is a target, its context the id before it.
SELECT context_id, token_id, count(*) AS count, (sum(count(*)) OVER (PARTITION BY context_id))::BIGINT AS context_total
FROM (SELECT ids[j]::INT AS context_id, ids[j + 1]::INT AS token_id
      FROM (SELECT ids, unnest(range(1, len(ids))) AS j FROM ({encoded})))
GROUP BY context_id, token_id
