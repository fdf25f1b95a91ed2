"""Queries that span races and seasons."""
