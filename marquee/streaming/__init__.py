"""Structured Streaming jobs over the catalogue change feed."""
