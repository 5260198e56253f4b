SELECT measure_id::VARCHAR AS record_key, 'table' AS source, breed, height, weight
FROM (SELECT DISTINCT measure_id, breed, height, weight FROM measurements)
UNION ALL
SELECT file || '#' || line_no::VARCHAR, 'csv', breed, height, weight FROM ({parsed}) WHERE status = 'ok'
