"""Analytical queries on individual races."""
