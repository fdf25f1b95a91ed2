"""Queries for record linkage, ratings, forecasts and suggestions."""
