"""Spark runtime utilities: session setup, size limits, shared scratch storage and concurrent actions."""
