SELECT vec_id,
       CASE WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> 4 THEN 'wrong_length'
            WHEN list_bool_or(list_transform(features, lambda e: e IS NULL)) THEN 'null_element'
            WHEN list_bool_or(list_transform(features, lambda e: isnan(e))) THEN 'nan_element'
            ELSE 'ok' END AS status,
       features, species
FROM labeled_vectors
