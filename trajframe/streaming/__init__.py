"""Structured Streaming jobs over arriving trajectory files and submitted requests."""
