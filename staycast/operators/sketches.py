"""Single-pass approximate aggregations. Tasks shuffle fixed-size sketches instead of rows.

Each group's sketches are merged in two stages: within buckets of scan tasks, then across buckets.
This preserves scan parallelism without any single task merging a sketch from every scan task.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, expr, lit

from staycast.functions.encoding import IS_VALID_CALL
from staycast.functions.sql import literal, literals, named_columns
from staycast.operators.metrics import filter_valid_predictions

# Theta sketches keep 2 ** 14 hashes: exact up to that many callers, then within 0.8% (one sigma).
_THETA_LOG_SIZE = 14

# With a million scan tasks, each stage merges a thousand sketches per group.
TASKS_PER_BUNDLE = 1_000


def duration_quantiles(
    calls: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    sketch_size: int = 2**15,
) -> DataFrame:
    """Estimate duration percentiles per known call type. Each estimate is an observed duration.

    Uses randomized KLL sketches. With 99% confidence, a percentile's normalized rank error is less
    than ``3 / sketch_size``.
    """
    probabilities = literals(percent / 100 for percent in percents)
    merged_sketch = f"kll_merge_agg_double(sketch, {sketch_size})"
    estimates = (
        f"kll_sketch_get_quantile_double({merged_sketch}, array({probabilities}))"
    )
    return (
        _group_by_bucket(calls.filter(IS_VALID_CALL), "call_type")
        .agg(
            *named_columns(
                n="count(*)", sketch=f"kll_sketch_agg_double(duration, {sketch_size})"
            )
        )
        .groupBy("call_type")
        .agg(*named_columns(n_calls="sum(n)", estimates=estimates))
        .selectExpr("call_type", "n_calls", "posexplode(estimates) AS (at, duration)")
        .selectExpr(
            "call_type",
            f"array({literals(percents)})[at] percent",
            "n_calls",
            "duration",
        )
    )


def distinct_callers(calls: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct callers for each load date and for the trailing window ending on it.

    The calls are read once, and each day's sketch is merged into the windows that contain it. A
    theta sketch depends only on the set of callers, not on row order or duplicates.
    """
    merged_sketch = f"theta_union_agg(callers, {_THETA_LOG_SIZE})"
    return (
        _group_by_bucket(calls, "load_date")
        .agg(
            *named_columns(
                n="count(*)", callers=f"theta_sketch_agg(user_id, {_THETA_LOG_SIZE})"
            )
        )
        .groupBy("load_date")
        .agg(*named_columns(n_calls="sum(n)", callers=merged_sketch))
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .selectExpr(
            "date_add(load_date, age) AS load_date", "age", "n_calls", "callers"
        )
        .groupBy("load_date")
        .agg(
            *named_columns(
                n_calls="max(n_calls) FILTER (WHERE age = 0)",
                callers_day="max(theta_sketch_estimate(callers)) FILTER (WHERE age = 0)",
                callers_week=f"theta_sketch_estimate({merged_sketch})",
            )
        )
        .filter("n_calls IS NOT NULL")
    )


def heavy_callers(calls: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every caller above ``share`` of all records, and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the records. It is
    sized to keep the error below ``0.25 * share``, and the threshold is set to ``0.75 * share``.
    """
    n_top = math.ceil(2 / share)
    n_counters = math.ceil(16 / share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {n_top})"
    )
    return (
        _group_by_bucket(calls.filter("user_id IS NOT NULL"))
        .agg(
            *named_columns(
                n="count(*)", sketch=f"approx_top_k_accumulate(user_id, {n_counters})"
            )
        )
        # Group by a constant so that empty input returns no rows instead of merging zero sketches.
        .groupBy(lit("all"))
        .agg(*named_columns(n_total="sum(n)", top=top_k_expr))
        .selectExpr("inline(top) AS (user_id, n_calls)", "n_total")
        .filter(f"n_calls > {literal(0.75 * share)} * n_total")
    )


def roc_auc_bounds(
    predictions: DataFrame, keys: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Estimate ROC AUC with guaranteed bounds at most ``tolerance`` apart.

    Only groups with both classes are returned. In each bucket, a class is summarized by k evenly
    spaced, equally weighted quantiles. Regardless of skew or ties in the scores, this shifts the
    class's CDF, and hence the AUC, by at most ``1 / 2k`` plus the quantile sketch's rank error.
    """
    k = math.ceil(2.5 / tolerance)
    accuracy = math.ceil(25 / tolerance)
    error_bound = literal(2 * (1 / (2 * k) + 1 / accuracy))
    probabilities = f"array({literals((i + 0.5) / k for i in range(k))})"

    def summarize_class(label: int) -> str:
        scores = f"if(label = {label}, prob, NULL)"
        quantiles = f"percentile_approx({scores}, {probabilities}, {accuracy})"
        return f"if(count({scores}) > 0, struct(count({scores}) AS n, {quantiles} AS points), NULL)"

    def iter_weighted_scores(
        groups: pa.Array,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes, quantiles = groups.flatten().flatten()
        scores = quantiles.flatten().to_numpy()
        weights = np.repeat(sizes.to_numpy(), k).astype(float)
        for start, end in pairwise(
            accumulate(groups.value_lengths().to_pylist(), initial=0)
        ):
            sorted_indices = start * k + scores[start * k : end * k].argsort()
            yield scores[sorted_indices], weights[sorted_indices]

    def compute_weighted_auc(positives: tuple, negatives: tuple) -> float:
        (pos_scores, pos_weights), (neg_scores, neg_weights) = positives, negatives
        cum_weights = np.concatenate([[0], neg_weights.cumsum()])
        doubled_midranks = (
            cum_weights[neg_scores.searchsorted(pos_scores)]
            + cum_weights[neg_scores.searchsorted(pos_scores, "right")]
        )
        return np.average(doubled_midranks / (2 * cum_weights[-1]), weights=pos_weights)

    @arrow_udf("double")
    def auc_udf(positives: pa.Array, negatives: pa.Array) -> pa.Array:
        auc_values = map(
            compute_weighted_auc,
            iter_weighted_scores(positives),
            iter_weighted_scores(negatives),
        )
        return pa.array(auc_values, pa.float64())

    return (
        _group_by_bucket(filter_valid_predictions(predictions), *keys)
        .agg(
            *named_columns(
                n="count(*)", leavers=summarize_class(1), stayers=summarize_class(0)
            )
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                n_rows="sum(n)",
                leavers="array_agg(leavers)",
                stayers="array_agg(stayers)",
            )
        )
        .filter("size(leavers) > 0 AND size(stayers) > 0")
        .select(*keys, "n_rows", auc_udf("leavers", "stayers").alias("roc_auc"))
        .withColumn("auc_low", expr(f"greatest(roc_auc - {error_bound}, 0D)"))
        .withColumn("auc_high", expr(f"least(roc_auc + {error_bound}, 1D)"))
    )


def _group_by_bucket(rows: DataFrame, *keys: str) -> GroupedData:
    bucketed_df = rows.selectExpr(
        "*", f"spark_partition_id() DIV {TASKS_PER_BUNDLE} AS _bundle"
    )
    return bucketed_df.groupBy(*keys, "_bundle")
