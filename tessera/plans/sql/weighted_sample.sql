WITH valid AS ({valid}),
k AS (SELECT lower(regexp_replace(breed, '^\s+|\s+$', '', 'g')) AS breed_key, measure_id, weight,
             -ln(((('0x' || substr(md5('7:' || measure_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0)) / weight AS key
      FROM valid WHERE weight > 0)
SELECT breed_key, arg_min(measure_id, (key, measure_id)) AS measure_id, arg_min(weight, (key, measure_id)) AS weight
FROM k GROUP BY breed_key
