"""Queries that parse workbooks and their cells into tables."""
