WITH s AS ({scaled})
SELECT measure_id, sh AS scaled_height, sw AS scaled_weight FROM s
