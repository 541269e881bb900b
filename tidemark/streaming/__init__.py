"""Structured Streaming jobs over message topics and document streams."""
