"""Queries that read registration exports."""
