"""Predefined queries. Each takes a SparkSession and a raw table directory and returns a DataFrame.

Defaults come from `unspent.settings`. Queries that write tables accept an optional `target`
warehouse directory, and otherwise create a new warehouse in the cluster's shared directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from unspent.queries import (
    audits,
    backtests,
    core,
    deliveries,
    forecasts,
    incremental,
    insights,
    streams,
)

QUERY_MODULES = (
    core,
    deliveries,
    backtests,
    audits,
    insights,
    incremental,
    streams,
    forecasts,
)

Query = Callable[..., DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
