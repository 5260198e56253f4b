SELECT batch_id, slot, padded AS ids FROM ({padded})
