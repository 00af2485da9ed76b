"""Structured Streaming jobs: raw transaction ingest and incrementally maintained gold tables."""
