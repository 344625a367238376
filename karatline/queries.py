"""Discover the package's `query_<name>(spark, folder)` functions and index them by name."""

from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from karatline import jobs, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_PREFIX = "query_"


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, jobs, streaming, models):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name)).items()
            queries.update(
                {
                    name.removeprefix(_PREFIX): query
                    for name, query in members
                    if name.startswith(_PREFIX)
                }
            )
    return queries
