"""Structured Streaming versions of the incremental feed jobs."""
