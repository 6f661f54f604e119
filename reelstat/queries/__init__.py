"""Predefined queries over a data directory: each maps ``(spark, data_dir)`` to a DataFrame.

Queries that write data use a new scratch directory or database, unless a database is configured on
the session. To retain the output, call the underlying jobs with your own directories.

Each ``<QUERY>_SQL`` constant is an unoptimized DuckDB SQL reference implementation of the
corresponding query. The tests check that both return the same result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every query function in this package, keyed by name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
