"""Structured Streaming jobs: request ingestion, scoring and per-batch drift."""
