"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries read their tables from the directory and never modify it. A query that runs a job uses a temporary store
under `spark.checkpoint.dir` and returns the output written there. Most have an equivalent DuckDB SQL query
under `sql/`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sensorlake.plans import (
    analytics,
    fleet,
    loading,
    monitoring,
    quality,
    rollups,
    upkeep,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            upkeep,
            rollups,
            quality,
            analytics,
            fleet,
            monitoring,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
