"""Structured Streaming jobs over appointment files as they land."""
