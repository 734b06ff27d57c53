"""Structured Streaming jobs: live ingest, the live feed, and live aggregates."""
