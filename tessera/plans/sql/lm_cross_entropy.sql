WITH e AS ({encoded}), p AS ({probs}),
t AS (SELECT ids[j]::INT AS context_id, ids[j + 1]::INT AS token_id FROM (SELECT ids, unnest(range(1, len(ids))) AS j FROM e))
SELECT count(*) AS targets, avg(-ln(p.prob)) AS loss, exp(avg(-ln(p.prob))) AS perplexity
FROM t JOIN p USING (context_id, token_id)
