SELECT vec_id, species, features[1] AS x, features[2] AS y
FROM labeled_vectors
WHERE features IS NOT NULL AND len(features) = 4
  AND NOT list_bool_or(list_transform(features, lambda e: e IS NULL OR isnan(e)))
  AND species IS NOT NULL
