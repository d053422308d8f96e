"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stakescope.plans import (
    blocks,
    concentration,
    economics,
    estimates,
    ingest,
    mev,
    refresh,
    revenue,
    rewards,
    validators,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    refresh,
    ingest,
    rewards,
    economics,
    revenue,
    concentration,
    mev,
    validators,
    blocks,
    estimates,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name in definition order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }
