"""Structured Streaming jobs: report ingest and verdict recording."""
