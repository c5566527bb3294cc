"""Structured Streaming jobs that incrementally update the store as new files land."""
