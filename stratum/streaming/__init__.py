"""Structured Streaming versions of the ingest and promotion jobs."""
