"""Catalog for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swipelake.queries import (
    cards,
    estimates,
    feeds,
    fraud,
    layers,
    maintenance,
    networks,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_BATCH_MODULES = (
    layers,
    feeds,
    reports,
    maintenance,
    quality,
    cards,
    fraud,
    networks,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name in definition order."""
    return {
        name: member
        for module in (*_BATCH_MODULES, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
