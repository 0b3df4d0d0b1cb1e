"""Structured Streaming jobs over landing folders of pair records and search requests."""
