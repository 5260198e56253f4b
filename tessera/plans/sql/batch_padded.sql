-- Encoded bodies in corpus-order batches, padded to the longest ids of the batch.
SELECT batch_id, slot, (ids || list_transform(range(m - len(ids)), lambda x: 0))::INT[] AS padded
FROM (SELECT o.batch_id, o.slot, e.ids, max(len(e.ids)) OVER (PARTITION BY o.batch_id) AS m
      FROM ({ordered}) o JOIN ({encoded}) e USING (shard, line_no))
