"""Batch jobs that compose operators, validate their input, and write tables and reports."""
