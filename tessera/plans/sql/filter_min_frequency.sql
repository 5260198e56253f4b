SELECT token, freq FROM ({counts}) WHERE freq >= 8
