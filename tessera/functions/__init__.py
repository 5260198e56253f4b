"""Column-level building blocks: hashing, vector distances and text."""
