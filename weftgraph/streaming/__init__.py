"""Structured Streaming jobs over landed text files."""
