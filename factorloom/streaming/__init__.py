"""Structured Streaming jobs that update tables as broker responses and bars arrive."""
