"""Structured Streaming jobs over the raw extracts."""
