"""Structured Streaming jobs over an upload landing folder."""
