"""Structured Streaming and incremental maintenance of the review tables."""
