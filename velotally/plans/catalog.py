"""Discover the predefined queries and look them up by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every module in this package's subpackages, keyed by name."""
    queries = {}
    for path in sorted(Path(__file__).parent.glob("*/[a-z]*.py")):
        module = import_module(f"{__package__}.{path.parent.name}.{path.stem}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries
