"""Structured Streaming jobs over the incoming rating feed."""
