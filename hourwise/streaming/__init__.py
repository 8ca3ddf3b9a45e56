"""Structured Streaming jobs that keep stored results current."""
