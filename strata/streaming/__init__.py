"""Structured Streaming jobs over arriving transaction files."""
