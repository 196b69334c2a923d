"""Structured Streaming jobs: review landing, first-valid-copy deduplication, daily counts, app KPIs."""
