"""Structured Streaming jobs over the daily report stream."""
