{encoded}
