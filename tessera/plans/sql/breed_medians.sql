WITH valid AS ({valid}),
k AS (SELECT lower(regexp_replace(breed, '^\s+|\s+$', '', 'g')) AS breed_key, height, weight FROM valid),
m AS (SELECT breed_key, count(*) AS n, median(height) AS mh, median(weight) AS mw FROM k GROUP BY breed_key)
SELECT m.breed_key, any_value(m.n) AS n, any_value(m.mh) AS median_height, any_value(m.mw) AS median_weight,
       avg(abs(k.height - m.mh)) AS mad_height, avg(abs(k.weight - m.mw)) AS mad_weight
FROM k JOIN m ON k.breed_key IS NOT DISTINCT FROM m.breed_key
GROUP BY m.breed_key
