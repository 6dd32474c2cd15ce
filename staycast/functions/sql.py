"""Format identifiers and constants as Spark SQL. Never used on strings from the input data."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a SQL literal. Floats become full-precision doubles rather than decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Format comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in columns.items()
    )


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in expressions.items()]
