"""Structured Streaming jobs over arriving app-event files."""
