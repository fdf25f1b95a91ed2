"""Compute cycling stage race standings on Spark, from raw timing sheets to published reports."""

from velotally.race_data import RaceData
from velotally.rules import Rules

__all__ = ["RaceData", "Rules"]
