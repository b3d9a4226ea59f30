"""Catalog of built-in queries. Each query takes a SparkSession and a snapshot directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "valuation",
    "quality",
    "monitor",
    "reports",
    "learning",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module, keyed by name."""
    modules = (import_module(f"tradekeel.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
