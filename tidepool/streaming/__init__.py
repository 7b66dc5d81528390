"""Structured Streaming jobs over a topic feed."""
