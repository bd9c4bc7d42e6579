"""Registry of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = ("staging", "star", "updates", "quality", "marts", "statistics", "learning")


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
