"""Structured Streaming jobs over the question log and the catalogue change feed."""
