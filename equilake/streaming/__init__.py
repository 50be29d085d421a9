"""Incremental loads as Structured Streaming queries."""
