"""Structured Streaming jobs that incrementally update stored results from the feed."""
