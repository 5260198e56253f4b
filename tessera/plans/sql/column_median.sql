WITH valid AS ({valid})
SELECT 'height' AS feature, count(*) AS n, median(height) AS median FROM valid
UNION ALL
SELECT 'weight', count(*), median(weight) FROM valid
