-- Add-one smoothed probability of every (context id, token id) pair over the vocabulary.
WITH c AS ({bigrams}), vs AS (SELECT count(*) AS v FROM ({vocab})),
tot AS (SELECT context_id, any_value(context_total) AS total FROM c GROUP BY context_id),
grid AS (SELECT a.range::INT AS context_id, b.range::INT AS token_id FROM range((SELECT v FROM vs)) a, range((SELECT v FROM vs)) b)
SELECT g.context_id, g.token_id, (coalesce(c.count, 0) + 1) / (coalesce(tot.total, 0) + (SELECT v FROM vs)) AS prob
FROM grid g LEFT JOIN c USING (context_id, token_id) LEFT JOIN tot USING (context_id)
