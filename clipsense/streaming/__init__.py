"""Structured Streaming jobs: enrichment, windows, de-duplication, alerts, merges."""
