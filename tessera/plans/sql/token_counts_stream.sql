SELECT token, freq FROM ({counts})
