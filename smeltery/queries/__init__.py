"""Predefined queries: functions that take a session and input directory and return a DataFrame.

Queries that write tables use a new lake in the shared scratch space, so running one never
modifies production tables. To persist results, call the jobs in ``smeltery.plans`` instead.

A query ``name`` is paired with ``NAME_SQL``, a reference implementation in DuckDB SQL over views
named after the inputs. It omits columns that depend on the current time or the file layout.
The tests compare each query's result against its reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "input_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
