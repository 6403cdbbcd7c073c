"""Structured Streaming jobs that incrementally update tables from streaming sources."""
