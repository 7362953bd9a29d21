"""Structured Streaming jobs: running counts, admissions and upserts over arriving requests."""
