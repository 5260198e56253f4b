{probs}
