"""Structured Streaming jobs over the source feeds."""
