"""Structured Streaming jobs over arriving upload records."""
