"""Queries that replay an archive through the streaming jobs."""
