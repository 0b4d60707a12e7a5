"""Structured Streaming loaders: dimensions, fact, incremental warehouse, counts."""
