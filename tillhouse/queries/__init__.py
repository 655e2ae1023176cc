"""Reports and jobs, each exposed as a function `(spark, folder) -> DataFrame` over a folder of input tables.

Jobs that write tables use a new scratch folder and return the written data. Where a result can be
expressed in plain SQL, a `<NAME>_SQL` constant next to the function holds the equivalent DuckDB query
over the same tables, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    cpu,
    exports,
    layouts,
    loads,
    quality,
    revenue,
    runs,
    streams,
    timings,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        cpu,
        exports,
        layouts,
        loads,
        quality,
        revenue,
        runs,
        streams,
        timings,
        updates,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
