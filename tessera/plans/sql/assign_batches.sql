SELECT shard, line_no, batch_id, slot FROM ({ordered})
