"""Catalog of built-in queries, keyed by name.

Each query takes a Spark session and a location, either a warehouse or a plain folder of tables.
Queries never modify the tables at that location: any writes go to a branch.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "staging",
    "lookups",
    "merging",
    "loads",
    "streaming",
    "monitoring",
    "quality",
    "reports",
    "models",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's ``queries`` module, keyed by name."""
    module = import_module(f"batchwright.{area}.queries")
    return {
        name: query
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
