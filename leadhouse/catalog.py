"""Registry of named queries: the public functions taking `(spark, data_dir)` in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "history", "reports", "matching", "models", "streaming")


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name, in package order."""
    queries = {}
    for package in PACKAGES:
        for name, member in vars(import_module(f"leadhouse.{package}.queries")).items():
            is_public_function = inspect.isfunction(member) and not name.startswith("_")
            if is_public_function and list(inspect.signature(member).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                queries[name] = member
    return queries
