"""Range-partition documents by id, avoiding the text scan that a range shuffle would require."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    when,
)

from staycast.functions.sql import literals

# With this many sampled ids per range, range sizes vary by about 6%.
SAMPLES_PER_RANGE = 256

# The low bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_IDS_PER_PARTITION = 2**33


def compute_range_bounds(
    docs: DataFrame, n_ranges: int, n_rows: int | None = None
) -> list[int]:
    """Return ascending id bounds that split ``docs`` into about ``n_ranges`` similar-sized ranges.

    A sample of ids is sorted across the cluster, and each task emits evenly spaced ids from its
    partition. Each task therefore sees only part of the sample, and only the bounds are collected.
    Sampling affects only the range sizes. Pass ``n_rows`` to avoid a count.
    """
    n_rows = docs.count() if n_rows is None else n_rows
    if n_ranges < 2 or not n_rows:
        return []
    step = min(math.ceil(n_rows / n_ranges), SAMPLES_PER_RANGE)
    sample = (
        docs.select("doc_id")
        .dropna()
        .sample(min(step * n_ranges / n_rows, 1.0), seed=0)
    )
    is_boundary = (
        monotonically_increasing_id() % _ROW_IDS_PER_PARTITION % step == step - 1
    )
    return sorted(
        {bound for (bound,) in sample.orderBy("doc_id").filter(is_boundary).collect()}
    )


def range_partition_id(bounds: list[int]) -> Column:
    """Count the ``bounds`` below ``doc_id`` by binary search. Null ids map to the last range."""
    bounds_array = expr(f"CAST(array({literals(bounds)}) AS array<long>)")

    def search_step(index: Column, stride: Column) -> Column:
        bound = get(bounds_array, index + stride - 1)
        is_below = coalesce(bound < col("doc_id"), bound.isNotNull())
        return when(is_below, index + stride).otherwise(index)

    strides = [2**power for power in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(lit(strides), lit(0), search_step)
