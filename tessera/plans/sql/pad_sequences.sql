SELECT shard, line_no, (CASE WHEN len(ids) >= 64 THEN ids[1:64] ELSE ids || list_transform(range(64 - len(ids)), lambda x: 0) END)::INT[] AS padded
FROM ({encoded})
