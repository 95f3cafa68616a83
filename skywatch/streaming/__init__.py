"""Structured Streaming jobs: ingest, running country table, window series, scoring."""
