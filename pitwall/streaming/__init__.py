"""Structured Streaming jobs over deliveries arriving one file date at a time."""
