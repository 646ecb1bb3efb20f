"""Readers and ingest jobs: raw landed inputs to typed tables."""
