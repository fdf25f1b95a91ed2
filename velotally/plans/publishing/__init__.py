"""Queries that write files or database tables and read them back."""
