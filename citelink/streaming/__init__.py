"""Structured Streaming jobs over harvested citations."""
