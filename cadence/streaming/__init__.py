"""Structured Streaming jobs over the JSON event feed."""
