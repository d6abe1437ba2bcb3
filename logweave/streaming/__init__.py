"""Structured Streaming jobs over a log topic."""
