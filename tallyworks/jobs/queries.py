"""Discover predefined queries and run them as jobs."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyworks import plans
from tallyworks.sources.stored import publish


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query in :mod:`tallyworks.plans`, by a name such as ``site.payback_curve``."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                queries[f"{module_info.name}.{name}"] = function
    return queries


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a query, such as ``site.payback_curve``, and publish its result under that name."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(queries)}"
        )
    return publish(queries[name](spark, data_dir), output_dir, name)
