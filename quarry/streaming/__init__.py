"""Incremental jobs: Structured Streaming reports and the day-by-day merge."""
