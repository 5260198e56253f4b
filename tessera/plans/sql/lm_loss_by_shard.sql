WITH e AS ({encoded}), p AS ({probs}),
t AS (SELECT shard, ids[j]::INT AS context_id, ids[j + 1]::INT AS token_id FROM (SELECT shard, ids, unnest(range(1, len(ids))) AS j FROM e)),
l AS (SELECT shard, count(*) AS targets, avg(-ln(p.prob)) AS loss FROM t JOIN p USING (context_id, token_id) GROUP BY shard),
s AS (SELECT shard, count(*) AS sequences, sum(len(list_filter(ids, lambda i: i = 1)))::BIGINT AS unknown FROM e GROUP BY shard)
SELECT shard, sequences, targets, loss, unknown FROM s JOIN l USING (shard)
