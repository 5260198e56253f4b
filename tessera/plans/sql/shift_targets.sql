SELECT batch_id, slot, padded[1:len(padded) - 1] AS x, padded[2:len(padded)] AS y FROM ({padded})
