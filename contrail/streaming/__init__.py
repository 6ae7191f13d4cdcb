"""Structured Streaming jobs: ingest, clean, windows, sessions and alerts."""
