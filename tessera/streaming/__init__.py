"""Structured Streaming jobs over the news message topic."""
