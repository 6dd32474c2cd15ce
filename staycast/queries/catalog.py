"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staycast.queries import (
    call_streams,
    evaluation,
    explanation,
    exploration,
    monitoring,
    preparation,
    releases,
    scoring,
    serving,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    preparation,
    exploration,
    training,
    evaluation,
    releases,
    scoring,
    explanation,
    serving,
    monitoring,
    call_streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
