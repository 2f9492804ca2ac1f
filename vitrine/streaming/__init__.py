"""Structured Streaming jobs: incremental job-state tracking and page-by-page upserts."""
