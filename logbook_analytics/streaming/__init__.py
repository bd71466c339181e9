"""Structured Streaming jobs: export files and the correction feed as they arrive."""
