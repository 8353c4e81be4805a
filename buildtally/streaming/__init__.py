"""Structured Streaming jobs that update tables as server responses and build records arrive."""
