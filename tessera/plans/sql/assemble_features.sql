WITH valid AS ({valid})
SELECT measure_id, breed, [height, weight] AS features FROM valid
