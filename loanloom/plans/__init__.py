"""Named queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``; call
the job directly to choose the output path. Each ``<topic>_sql`` module provides DuckDB SQL reference
implementations of the queries in ``<topic>``, and the tests check that their results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. Every public function in a topic module is a query; no registration is needed."""
    topics = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith("_sql")
    ]
    return {
        name: query
        for module in (
            importlib.import_module(f"{__name__}.{topic}") for topic in topics
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
