"""Registry for looking up named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nextbuy.plans import (
    audits,
    candidate_log,
    carts,
    database,
    estimates,
    evaluation,
    graph,
    learning,
    maintenance,
    model,
    publishing,
    purchases,
    ranking,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    candidate_log,
    publishing,
    ranking,
    purchases,
    carts,
    database,
    maintenance,
    model,
    audits,
    evaluation,
    streams,
    graph,
    estimates,
    learning,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the SQL that defines the expected result of `query`, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
