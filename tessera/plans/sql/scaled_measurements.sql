-- Usable records scaled about the exact median by the mean absolute deviation.
WITH valid AS ({valid}),
m AS (SELECT median(height) AS mh, median(weight) AS mw FROM valid),
a AS (SELECT avg(abs(height - mh)) AS ah, avg(abs(weight - mw)) AS aw FROM valid, m)
SELECT measure_id, breed,
       CASE WHEN ah = 0 THEN 0.0 ELSE (height - mh) / ah END AS sh,
       CASE WHEN aw = 0 THEN 0.0 ELSE (weight - mw) / aw END AS sw
FROM valid, m, a
