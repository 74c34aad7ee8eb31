"""Structured Streaming jobs over landed line files."""
