"""Structured Streaming versions of the ingest and generation jobs."""
