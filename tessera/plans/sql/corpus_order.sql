-- Clean bodies numbered in corpus order, with batch and slot for batches of 16.
SELECT shard, line_no, body, i, (i // 16)::BIGINT AS batch_id, (i % 16)::INT AS slot
FROM (SELECT *, row_number() OVER (ORDER BY shard, line_no) - 1 AS i FROM ({clean}))
