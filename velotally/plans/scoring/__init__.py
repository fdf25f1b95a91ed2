"""Queries that score and rank the stored tables."""
