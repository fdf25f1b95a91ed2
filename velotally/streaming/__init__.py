"""Structured Streaming jobs that keep stored tables up to date while a race is in progress."""
