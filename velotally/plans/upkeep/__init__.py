"""Maintenance queries that update stored tables in place."""
