"""Structured Streaming jobs: live grid, daily counts, location scoring, CSV ingest."""
