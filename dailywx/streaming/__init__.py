"""Structured Streaming jobs over arriving observation rows."""
