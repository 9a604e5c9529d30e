"""Structured Streaming jobs: stream landing, reading validation and arrival-driven ingest."""
