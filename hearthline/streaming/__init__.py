"""Structured Streaming jobs that incrementally update tables as pages, files and records arrive."""
