{vocab}
