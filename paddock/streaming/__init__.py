"""Structured Streaming jobs over arriving result files."""
