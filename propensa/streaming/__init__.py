"""Structured Streaming jobs over the score feed, run history and landed extracts."""
