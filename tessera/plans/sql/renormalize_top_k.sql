SELECT context_id, token_id, prob / sum(prob) OVER (PARTITION BY context_id) AS p FROM ({topk})
