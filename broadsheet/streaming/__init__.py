"""Structured Streaming versions of the ingestion, table maintenance and serving jobs."""
