-- Four special tokens, then characters seen at least 8 times by falling count.
SELECT * FROM (VALUES ('[PAD]', 0), ('[UNK]', 1), ('[CLS]', 2), ('[SEP]', 3)) s(token, token_id)
UNION ALL
SELECT token, (row_number() OVER (ORDER BY freq DESC, first_shard, first_line_no, first_pos) + 3)::INT
FROM ({counts}) WHERE freq >= 8
