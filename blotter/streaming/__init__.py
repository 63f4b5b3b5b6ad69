"""Structured Streaming jobs over the arriving report feed."""
