SELECT o.shard, o.line_no, o.pos::INT AS pos, o.token, coalesce(v.token_id, 1)::INT AS token_id
FROM ({occurrences}) o LEFT JOIN ({vocab}) v USING (token)
