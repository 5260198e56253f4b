-- Raw CSV lines parsed by their file's header (no quoting, no trimming).
WITH m AS (SELECT DISTINCT ON (file, line_no) file, line_no, line FROM measure_csv),
h AS (SELECT file, string_split(regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                                             '\r$', ''), ',') AS hf
      FROM m WHERE line_no = 0),
d AS (SELECT m.file, m.line_no, m.line, regexp_replace(m.line, '\r$', '') AS l, h.hf FROM m LEFT JOIN h USING (file) WHERE m.line_no <> 0),
f AS (SELECT *, string_split(l, ',') AS fs FROM d),
v AS (SELECT *, fs[list_position(hf, 'breed')] AS b, fs[list_position(hf, 'height')] AS hs,
             fs[list_position(hf, 'weight')] AS ws,
             CASE WHEN list_position(hf, 'age') IS NULL THEN NULL ELSE fs[list_position(hf, 'age')] END AS a
      FROM f),
s AS (SELECT *, CASE WHEN l = '' THEN 'blank'
                     WHEN hf IS NULL OR len(fs) <> len(hf) THEN 'field_count'
                     WHEN NOT (coalesce(regexp_full_match(hs, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
                               AND coalesce(regexp_full_match(ws, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)) THEN 'bad_number'
                     ELSE 'ok' END AS status
      FROM v)
SELECT file, line_no, line, status,
       CASE WHEN status = 'ok' THEN b END AS breed,
       CASE WHEN status = 'ok' THEN hs::DOUBLE END AS height,
       CASE WHEN status = 'ok' THEN ws::DOUBLE END AS weight,
       CASE WHEN status = 'ok' THEN TRY_CAST(a AS INTEGER) END AS age
FROM s
