"""Readers and validators of the raw inputs, and the model store."""
