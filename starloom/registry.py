"""Look up built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("sources", "plans", "quality", "reports", "streaming", "mining", "models")


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a subpackage's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"starloom.{package}.queries")
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all subpackages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
