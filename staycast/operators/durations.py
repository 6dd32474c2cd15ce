"""Call duration distributions per known call type, computed without sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from staycast.functions.encoding import IS_VALID_CALL
from staycast.functions.sql import literal, named_columns
from staycast.operators.ordered import order_statistics
from staycast.sources.files import create_small_dataframe
from staycast.sources.scratch import materialize

MAX_BINS = 50
GRID_POINTS = 200

# The density grid extends this many bandwidths beyond the shortest and the longest call.
GRID_MARGIN = 3

# Past this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39

# Smaller densities are reported as 0.
MIN_DENSITY = 1e-12


def duration_counts(calls: DataFrame) -> DataFrame:
    """Count calls per known call type and distinct finite duration (``value``)."""
    valid_calls = calls.filter(IS_VALID_CALL)
    return valid_calls.groupBy("call_type", col("duration").alias("value")).count()


def duration_histogram(calls: DataFrame) -> DataFrame:
    """Build a density histogram per call type, with Freedman-Diaconis bins from exact quartiles."""
    counts = materialize(duration_counts(calls))
    # Like every table this module broadcasts, this has one row per known call type.
    layouts = create_small_dataframe(
        calls.sparkSession,
        _histogram_layouts(counts),
        {
            "call_type": "string",
            "n": "bigint",
            "low": "double",
            "high": "double",
            "bins": "int",
        },
    )
    bin_expr = "int(least(floor(bins * (value - low) / (high - low)), bins - 1))"
    bin_counts = (
        counts.join(broadcast(layouts), "call_type")
        .groupBy("call_type", expr(f"{bin_expr} AS bin"))
        .agg(F.sum("count").alias("n_calls"))
    )
    return (
        layouts.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin")
        .withColumn("width", expr("(high - low) / bins"))
        .join(bin_counts, ["call_type", "bin"], "left")
        .selectExpr(
            "call_type",
            "bin",
            "low + bin * width AS lower_edge",
            "if(bin = bins - 1, high, low + (bin + 1) * width) AS upper_edge",
            "coalesce(n_calls, 0) AS n_calls",
            "coalesce(n_calls, 0) / (n * width) AS density",
        )
    )


def duration_density(calls: DataFrame, n_points: int = GRID_POINTS) -> DataFrame:
    """Estimate a Gaussian kernel density per call type on a uniform grid, using Scott's rule.

    Each distinct duration contributes only to grid points within the kernel cutoff. More calls
    give a smaller bandwidth, and so fewer grid points per duration.
    """
    grids = create_small_dataframe(
        calls.sparkSession,
        _density_grids(calls, n_points),
        {
            "call_type": "string",
            "n": "bigint",
            "h": "double",
            "start": "double",
            "step": "double",
        },
    )
    first_point = (
        f"int(greatest(floor((value - {KERNEL_CUTOFF} * h - start) / step), 0))"
    )
    last_point = f"int(least(ceil((value + {KERNEL_CUTOFF} * h - start) / step), {n_points - 1}))"
    kernel_sums = (
        duration_counts(calls)
        .join(broadcast(grids), "call_type")
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point")
        .selectExpr(
            "call_type", "point", "count", "(start + point * step - value) / h AS z"
        )
        .groupBy("call_type", "point")
        .agg(expr("sum(count * exp(-z * z / 2)) AS mass"))
    )
    density = "mass / (n * h * sqrt(2 * pi()))"
    return (
        grids.selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point")
        .join(kernel_sums, ["call_type", "point"], "left")
        .selectExpr(
            "call_type",
            "point",
            "start + point * step AS x",
            f"if({density} >= {literal(MIN_DENSITY)}, {density}, 0D) AS density",
        )
    )


def _histogram_layouts(counts: DataFrame) -> list[tuple]:
    """Return the call count, histogram range and number of bins for each call type."""
    quartile_ranks = [
        f"least({quartile} * (n - 1) DIV 4 + {offset}, n)"
        for quartile in (1, 3)
        for offset in (1, 2)
    ]
    values_by_type: dict[tuple[str, int], list[float]] = {}
    statistics = order_statistics(counts, ["call_type"], ["1", *quartile_ranks, "n"])
    for call_type, _, value, n in sorted(statistics.collect()):
        values_by_type.setdefault((call_type, n), []).append(value)

    layouts = []
    for (call_type, n), (
        low,
        below_q1,
        above_q1,
        below_q3,
        above_q3,
        high,
    ) in values_by_type.items():
        if low == high:
            layouts.append((call_type, n, low - 0.5, high + 0.5, 1))
            continue
        q1 = below_q1 + (above_q1 - below_q1) * ((n - 1) % 4 / 4)
        q3 = below_q3 + (above_q3 - below_q3) * (3 * (n - 1) % 4 / 4)
        target_bins = (
            (high - low) / (2 * (q3 - q1) / n ** (1 / 3)) if q3 > q1 else math.isqrt(n)
        )
        layouts.append((call_type, n, low, high, math.ceil(min(target_bins, MAX_BINS))))
    return layouts


def _density_grids(calls: DataFrame, n_points: int) -> list[tuple]:
    """Return the call count, bandwidth and grid for each call type with non-constant durations."""
    agg_exprs = named_columns(
        n="count(*)",
        low="min(duration)",
        high="max(duration)",
        deviation="stddev_samp(duration)",
    )
    type_stats = (
        calls.filter(IS_VALID_CALL)
        .groupBy("call_type")
        .agg(*agg_exprs)
        .filter("low < high")
    )
    grids = []
    for call_type, n, low, high, stddev in type_stats.collect():
        bandwidth = stddev * n ** (-1 / 5)
        start = low - GRID_MARGIN * bandwidth
        end = high + GRID_MARGIN * bandwidth
        grids.append((call_type, n, bandwidth, start, (end - start) / (n_points - 1)))
    return grids
