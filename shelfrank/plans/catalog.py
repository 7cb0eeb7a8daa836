"""Lookup of predefined queries by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import (
    events,
    graph,
    monitoring,
    reviews,
    scoring,
    serving,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            reviews,
            monitoring,
            training,
            scoring,
            serving,
            graph,
            events,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
