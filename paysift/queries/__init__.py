"""Predefined queries that run the library on a directory of Parquet extracts.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
scratch warehouse. Where an exact result can be defined, a ``<NAME>_SQL`` constant next to the query
provides a DuckDB reference implementation, written for clarity rather than scale. The tests
compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
