"""Structured Streaming forms of the trend jobs."""
