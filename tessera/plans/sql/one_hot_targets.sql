SELECT batch_id, slot, unnest(range(len(y)))::INT AS pos, unnest(y)::INT AS hot_index,
       (SELECT count(*) FROM ({vocab}))::INT AS depth
FROM (SELECT batch_id, slot, padded[2:len(padded)] AS y FROM ({padded}))
