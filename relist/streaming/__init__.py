"""Structured Streaming jobs that consume the source's change feed."""
