WITH valid AS ({valid}),
m AS (SELECT median(height) AS mh, median(weight) AS mw FROM valid)
SELECT 'height' AS feature, any_value(mh) AS median, avg(abs(height - mh)) AS mad FROM valid, m
UNION ALL
SELECT 'weight', any_value(mw), avg(abs(weight - mw)) FROM valid, m
