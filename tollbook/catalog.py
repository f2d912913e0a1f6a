"""Catalog of predefined queries, discovered from the public functions in each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "subscribers",
    "usage",
    "plans",
    "quality",
    "campaign",
    "streaming",
    "estimates",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and the feed directory, and returns a DataFrame."""
    modules = [
        importlib.import_module(f"tollbook.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
