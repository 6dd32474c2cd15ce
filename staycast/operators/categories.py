"""Categorical encodings that use a vocabulary built from the data instead of a predefined list.

The vocabulary stays a DataFrame and is applied with a join. Only its size is collected. Data values
are never used as column names, where case, length and special characters could cause collisions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from staycast.functions.sql import literal, quote
from staycast.operators.explore import unpivot_columns
from staycast.operators.joins import lookup_join
from staycast.operators.ordered import with_row_number
from staycast.sources.scratch import materialize


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, with a 1-based ``position``.

    Numbers are sorted numerically and strings by code point.
    """
    numeric_fields = [
        c for c in df.select(*columns).schema if isinstance(c.dataType, NumericType)
    ]
    is_numeric = (
        " OR ".join(f"column_name = {literal(c.name)}" for c in numeric_fields)
        or "false"
    )
    sort_key = f"struct(if({is_numeric}, double(value), 0D), value)"
    distinct_values = materialize(unpivot_columns(df, columns).distinct())
    ranked = with_row_number(distinct_values, ["column_name"], sort_key)
    return ranked.selectExpr("column_name", "value", "int(position) AS position")


def vocabulary_sizes(vocabulary: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the values for each column in the output of ``build_vocabulary``."""
    sizes = dict(vocabulary.groupBy("column_name").count().collect())
    return {column: sizes.get(column, 0) for column in columns}


def one_hot_arrays(
    df: DataFrame, vocabulary: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Replace each column in ``sizes`` with a one-hot array. Nulls are encoded as all zeros."""
    for column, size in sizes.items():
        one_hot = f"array_insert(array_repeat(0, {size - 1}), _position, 1)"
        df = (
            _with_vocabulary_index(df, vocabulary, column)
            .withColumn(column, expr(f"coalesce({one_hot}, array_repeat(0, {size}))"))
            .drop("_position")
        )
    return df


def usage_arrays(long_usage: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """Build ``mins`` and ``n_calls`` arrays per caller, indexed by the call type vocabulary."""

    def to_dense(measure: str) -> str:
        zeros = f"array_repeat(0, {size})"
        return f"transform({zeros}, (zero, at) -> coalesce(by_type[at + 1].{measure}, zero))"

    # A caller has at most one entry per type, so the list is no longer than the output arrays.
    by_type = "map_from_entries(collect_list(struct(_position, struct(mins, n_calls))))"
    return (
        _with_vocabulary_index(long_usage, vocabulary, "call_type")
        .groupBy("user_id")
        .agg(expr(f"{by_type} AS by_type"))
        .selectExpr(
            "user_id",
            f"{to_dense('mins')} AS mins",
            f"{to_dense('n_calls')} AS n_calls",
        )
    )


def _with_vocabulary_index(
    df: DataFrame, vocabulary: DataFrame, column: str
) -> DataFrame:
    positions = vocabulary.filter(col("column_name") == column).selectExpr(
        "value AS _value", "position AS _position"
    )
    with_join_key = df.selectExpr("*", f"string({quote(column)}) AS _value")
    return lookup_join(with_join_key, positions, ["_value"]).drop("_value")
