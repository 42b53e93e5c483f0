"""Structured Streaming jobs whose results are committed once per micro-batch."""
