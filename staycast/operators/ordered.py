"""Running totals and ranks within groups of any size.

A window function processes each group in a single task. To avoid that, large groups are first
range-partitioned into slices at sampled boundaries, which keeps slices balanced even for skewed
values. Windows run within slices, and each slice is then combined with the totals of the preceding
slices from a lookup table with about one row per boundary.

The input is read up to three times and must be deterministic. Rows that tie on the sort key stay
in one slice, so pre-aggregate heavily repeated values.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    flatten,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from staycast.functions.sql import named_columns, quote
from staycast.operators.joins import lookup_join

# One row in this many is sampled as a range boundary. Boundaries affect task sizes, not results.
ROWS_PER_SLICE = 25_000

# Beyond this many boundaries, slices grow instead. This caps the data collected or broadcast here.
MAX_CUTS = 2**14 - 1

# A group with fewer sampled boundaries is small enough not to be split.
MIN_CUTS_PER_GROUP = 4

UP_TO_HERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
BEFORE_HERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
EVERYWHERE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(keys: Sequence[str], order: str, frame: str) -> str:
    """Build a window clause partitioned by ``keys`` and sorted ascending by the ``order`` expression."""
    partition_clause = f"PARTITION BY {', '.join(map(quote, keys))} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {order} {frame})"


class RangeBounds:
    """Range partition boundaries for the large groups of ``rows``, sampled in one pass."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: str) -> None:
        self._rows = rows.selectExpr("*", f"{order} AS _order")
        self._keys = keys
        hash_expr = f"xxhash64({', '.join([*map(quote, keys), '_order'])})"
        bounds_expr = (
            "transform(sort_array(collect_list(_order)), cut -> to_json(array(cut)))"
        )
        groups = (
            self._rows.filter(f"pmod({hash_expr}, {ROWS_PER_SLICE}) = 0")
            .orderBy(F.expr(hash_expr))
            .limit(MAX_CUTS)
            .groupBy(*keys)
            .agg(F.expr(f"{bounds_expr} AS _cuts"))
            .filter(f"size(_cuts) >= {MIN_CUTS_PER_GROUP}")
            .toArrow()
        )
        # Flatten all boundaries into one list. Each group occupies the index range [_first, _end).
        bounds_by_group = groups["_cuts"].to_pylist()
        self._cuts = [bound for bounds in bounds_by_group for bound in bounds]
        offsets = pa.array(accumulate(map(len, bounds_by_group), initial=0), pa.int32())
        ranges = {"_first": offsets[:-1], "_end": offsets[1:]}
        self._ranges = pa.table({key: groups[key] for key in keys} | ranges)

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def slices(self, cut_groups_only: bool = False) -> DataFrame:
        """Add the ``_slice`` index, which increases with the sort key and is null in unsplit groups."""
        if not self:
            return self._rows.selectExpr("*", "int(NULL) AS _slice").drop("_order")
        if self._keys:
            ranges_df = broadcast(self._rows.sparkSession.createDataFrame(self._ranges))
            rows = lookup_join(
                self._rows,
                ranges_df,
                self._keys,
                "inner" if cut_groups_only else "left",
            )
        else:
            rows = self._rows.selectExpr(
                "*", "0 AS _first", f"{len(self._cuts)} AS _end"
            )
        rows = rows.selectExpr("*", "nvl2(_first, 0, NULL) AS _slice")
        for power in reversed(range(len(self._cuts).bit_length())):
            rows = rows.withColumn("_slice", self._search_step(2**power))
        # The optimizer traces a join key back through projections, which would inline the search
        # steps into each other and blow up the expression. A one-row generator acts as a barrier.
        rows = rows.withColumn("_slice", explode(array("_slice")))
        return rows.drop("_order", "_first", "_end")

    def _search_step(self, stride: int) -> Column:
        """Build one step of a binary search for the number of boundaries before the row.

        The search is unrolled so that it is included in whole-stage codegen. Each step embeds
        only the boundaries it can reach, as a literal.
        """
        candidates_json = lit(
            "[" + ",".join(self._cuts[stride - 1 :: 2 * stride]) + "]"
        )
        schema = ArrayType(ArrayType(self._rows.schema["_order"].dataType))
        bound = get(
            flatten(from_json(candidates_json, schema)),
            F.expr(f"_slice DIV {2 * stride}"),
        )
        next_slice = col("_slice") + stride
        exceeds_group_bound = (next_slice <= col("_end")) & (bound < col("_order"))
        should_advance = (next_slice <= col("_first")) | exceeds_group_bound
        return when(should_advance, next_slice).otherwise(col("_slice"))


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: str, exprs: Mapping[str, str]
) -> DataFrame:
    """For each named expression, add its inclusive running sum and group total ``<name>_total``."""
    total_specs = {f"{name}_total": (expr, EVERYWHERE) for name, expr in exprs.items()}
    running_specs = {name: (expr, UP_TO_HERE) for name, expr in exprs.items()}
    return _apply_window_aggregate(
        rows, keys, order, "sum", running_specs | total_specs
    )


def preceding_maxima(
    rows: DataFrame, keys: Sequence[str], order: str, exprs: Mapping[str, str]
) -> DataFrame:
    """For each named expression, add its maximum over preceding rows; null in a group's first row."""
    preceding_specs = {name: (expr, BEFORE_HERE) for name, expr in exprs.items()}
    return _apply_window_aggregate(rows, keys, order, "max", preceding_specs)


def with_row_number(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add each group's 1-based row number ``position`` and its row count ``position_total``."""
    return running_sums(rows, keys, order, {"position": "1"})


def order_statistics(
    counts_df: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Return each group's exact k-th smallest values as ``keys``, ``which``, ``value`` and ``n``.

    ``counts_df`` has one row per group and distinct ``value``, with its ``count``. ``ranks`` are
    1-based rank expressions in terms of the group size ``n``; ``which`` is the index into them.
    """
    return (
        running_sums(counts_df, keys, "value", {"reached": "count"})
        .withColumnRenamed("reached_total", "n")
        .selectExpr("*", f"posexplode(array({', '.join(ranks)})) AS (which, wanted)")
        .filter("wanted > reached - count AND wanted <= reached")
        .select(*keys, "which", "value", "n")
    )


def _apply_window_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_func: str,
    output_specs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Apply ``sum`` or ``max`` to each (expression, frame) pair, merging results across slices."""
    bounds = RangeBounds(rows, keys, order)
    slice_keys = [*keys, "_slice"]
    local_exprs = {}
    slice_aggs = {}
    carry_exprs = {}
    merge_exprs = {}
    for name, (expr, frame) in output_specs.items():
        carry_col = f"_carried_{name}"
        local_exprs[name] = f"{agg_func}({expr}) {over(slice_keys, order, frame)}"
        slice_aggs[name] = f"{agg_func}({expr})"
        if frame == EVERYWHERE:
            carry_exprs[carry_col] = (
                f"{agg_func}({name}) {over(keys, '_slice', EVERYWHERE)}"
            )
            merge_exprs[name] = f"coalesce({carry_col}, {name})"
        else:
            carry_exprs[carry_col] = (
                f"{agg_func}({name}) {over(keys, '_slice', BEFORE_HERE)}"
            )
            sum_expr = f"{name} + coalesce({carry_col}, 0)"
            max_expr = f"greatest({name}, {carry_col})"
            merge_exprs[name] = sum_expr if agg_func == "sum" else max_expr

    local_df = bounds.slices().select("*", *named_columns(**local_exprs))
    if not bounds:
        return local_df.drop("_slice")
    carry_df = (
        bounds.slices(cut_groups_only=True)
        .groupBy(*slice_keys)
        .agg(*named_columns(**slice_aggs))
        .select(*slice_keys, *named_columns(**carry_exprs))
    )
    joined_df = lookup_join(local_df, broadcast(carry_df), slice_keys)
    return joined_df.select(*map(quote, rows.columns), *named_columns(**merge_exprs))
