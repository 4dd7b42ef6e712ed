"""Predefined queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job
write to a new path in the session's shared directory. If a query can be expressed in SQL, a
``<QUERY_NAME>_SQL`` constant holds the DuckDB reference query, and the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickline.queries import (
    audits,
    candles,
    charts,
    indicators,
    logs,
    market,
    models,
    serving,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (logs, candles, serving, charts, indicators, market, users, audits, models)


def get_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
