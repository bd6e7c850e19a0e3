"""Structured Streaming jobs: incremental bronze ingestion and live tables."""
