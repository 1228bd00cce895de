"""Structured Streaming jobs that incrementally update stored tables from crawls and requests."""
