-- Usable measurement records: one per measure_id, height and weight present and not NaN.
SELECT DISTINCT measure_id, breed, height, weight
FROM measurements
WHERE height IS NOT NULL AND weight IS NOT NULL AND NOT isnan(height) AND NOT isnan(weight)
