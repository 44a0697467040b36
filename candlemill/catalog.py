"""Registry of the built-in queries from all packages, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "sinks",
    "quality",
    "analytics",
    "learning",
    "streaming",
    "operators",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module. Each takes a data directory."""
    modules = [
        importlib.import_module(f"candlemill.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
