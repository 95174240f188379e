"""Structured Streaming jobs over a folder where search responses land as files."""
