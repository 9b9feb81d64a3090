"""Structured Streaming versions of the text and trip jobs."""
