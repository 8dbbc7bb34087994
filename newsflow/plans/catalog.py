"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from newsflow.plans import (
    estimates,
    features,
    ingest,
    landing,
    models,
    sentiment,
    streams,
    text,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_GROUPS = (
    ingest,
    landing,
    text,
    features,
    sentiment,
    vocabulary,
    estimates,
    streams,
    models,
)


def get_group_queries(group: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query group module, in definition order."""
    return {
        name: function
        for name, function in vars(group).items()
        if inspect.isfunction(function)
        and function.__module__ == group.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for group in QUERY_GROUPS
        for name, query in get_group_queries(group).items()
    }
