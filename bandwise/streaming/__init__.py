"""Structured Streaming jobs over the filing feed."""
