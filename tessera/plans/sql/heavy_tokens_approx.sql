SELECT token, freq AS est_freq FROM ({counts}) WHERE freq >= 0.0045 * (SELECT sum(freq) FROM ({counts}))
