"""Structured Streaming jobs that keep ridership and weather results current."""
