"""Structured Streaming jobs: ingest, daily class counts and the live soft vote."""
