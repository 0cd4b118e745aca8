"""Structured Streaming jobs over the meter topic."""
