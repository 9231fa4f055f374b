"""Structured Streaming jobs that incrementally update tables from the project change feed."""
