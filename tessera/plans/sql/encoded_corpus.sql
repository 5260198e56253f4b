-- Every clean body as [CLS], its token ids ([UNK] = 1 when unknown), [SEP].
SELECT c.shard, c.line_no,
       ([2] || list_filter(list(CASE WHEN o.pos IS NULL THEN NULL ELSE coalesce(v.token_id, 1) END ORDER BY o.pos),
                           lambda x: x IS NOT NULL) || [3])::INT[] AS ids
FROM ({clean}) c LEFT JOIN ({occurrences}) o USING (shard, line_no) LEFT JOIN ({vocab}) v USING (token)
GROUP BY c.shard, c.line_no
