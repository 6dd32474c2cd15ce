"""Write wide tables with one column per distinct value in the data.

Each job writes two datasets under ``output_path``: ``table``, with columns named
``<measure>_<position>``, and ``legend``, which maps each position and column to its value. Both
jobs return the written table with those columns packed into one array per measure.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staycast.functions.sql import literal, literals, quote
from staycast.operators.categories import (
    one_hot_arrays,
    usage_arrays,
    build_vocabulary,
    vocabulary_sizes,
)
from staycast.operators.explore import usage_long
from staycast.sources.files import write_parquet
from staycast.sources.scratch import materialize


def one_hot_job(
    subscribers: DataFrame,
    output_path: str,
    columns: Sequence[str] = ("area_code", "state"),
) -> DataFrame:
    """Write the subscribers with each of ``columns`` replaced by its one-hot encoding."""
    legend = _write_vocabulary(
        subscribers, {column: [column] for column in columns}, output_path
    )
    sizes = vocabulary_sizes(legend, columns)
    return _write_wide_table(
        one_hot_arrays(subscribers, legend, sizes), sizes, output_path
    )


def wide_usage_job(calls: DataFrame, output_path: str) -> DataFrame:
    """Write each caller's total minutes and call count, pivoted by call type."""
    usage = materialize(usage_long(calls))
    measures = ["mins", "n_calls"]
    legend = _write_vocabulary(usage, {"call_type": measures}, output_path)
    (size,) = vocabulary_sizes(legend, ["call_type"]).values()
    wide_df = usage_arrays(usage, legend, size)
    return _write_wide_table(wide_df, dict.fromkeys(measures, size), output_path)


def _write_vocabulary(
    df: DataFrame, measures: Mapping[str, Sequence[str]], output_path: str
) -> DataFrame:
    """Write the vocabulary of each key in ``measures``, with each value's output column names."""
    prefixes = ", ".join(
        f"{literal(name)}, array({literals(m)})" for name, m in measures.items()
    )
    names_expr = f"transform(map({prefixes})[column_name], prefix -> concat(prefix, '_', position))"
    legend = build_vocabulary(df, list(measures)).selectExpr(
        "*", f"{names_expr} AS wide_columns"
    )
    return write_parquet(legend, f"{output_path}/legend")


def _write_wide_table(
    df: DataFrame, sizes: Mapping[str, int], output_path: str
) -> DataFrame:
    unpack_exprs, pack_exprs = [], []
    for name, dtype in df.dtypes:
        if name in sizes:
            aliases = [quote(f"{name}_{i + 1}") for i in range(sizes[name])]
            unpack_exprs += [
                f"get({quote(name)}, {i}) AS {alias}" for i, alias in enumerate(aliases)
            ]
            pack_exprs.append(
                f"CAST(array({', '.join(aliases)}) AS {dtype}) AS {quote(name)}"
            )
        else:
            unpack_exprs.append(quote(name))
            pack_exprs.append(quote(name))
    return write_parquet(
        df.selectExpr(*unpack_exprs), f"{output_path}/table"
    ).selectExpr(*pack_exprs)
