"""Structured Streaming jobs: topic to landing files, topic to raw, streaming aggregates."""
