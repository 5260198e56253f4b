{clean}
