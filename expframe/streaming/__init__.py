"""Structured Streaming jobs: log ingestion and trial tracking."""
