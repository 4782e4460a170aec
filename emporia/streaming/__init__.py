"""Structured Streaming forms of the warehouse jobs."""
