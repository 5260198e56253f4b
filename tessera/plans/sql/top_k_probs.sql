SELECT context_id, token_id, rank, prob FROM (
  SELECT *, (row_number() OVER (PARTITION BY context_id ORDER BY prob DESC, token_id))::INT AS rank
  FROM ({probs}) WHERE token_id >= 3)
WHERE rank <= 100
