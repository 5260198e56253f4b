WITH c AS ({clean}), f AS ({counts})
SELECT (SELECT count(*) FROM c) AS sequences, (SELECT count(*) FROM ({vocab}))::INT AS vocab_size,
       (SELECT coalesce(sum(freq), 0) FROM f)::BIGINT AS characters,
       (SELECT coalesce(sum(freq) FILTER (WHERE freq < 8), 0) FROM f)::BIGINT AS unknown,
       16 AS batch_size, ((SELECT count(*) FROM c) // 16)::BIGINT AS steps_per_epoch,
       ceil((SELECT count(*) FROM c) / 16)::BIGINT AS batches_per_epoch
