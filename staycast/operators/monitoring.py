"""Build training baselines and measure feature and score drift against them.

A value's bin index is the number of its feature's bin edges strictly below it. The same binning
expression is used for the baseline, batch requests and streams.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staycast.functions.encoding import feature_name, feature_vector
from staycast.functions.sql import literal, literals, named_columns
from staycast.operators.ordered import order_statistics
from staycast.schema import QUANTITY_FEATURES, FEATURES, NUMERIC_FEATURES
from staycast.sources.files import create_small_dataframe

SCORE = "score"
MONITORED_COLUMNS = (*FEATURES, SCORE)

# These columns are binned by decile. All others are binary and have a single bin edge at 0.
CONTINUOUS_COLUMNS = (*QUANTITY_FEATURES, SCORE)
MAX_BINS = 10

BASELINE_COLUMNS = {
    "feature": "string",
    "bin": "int",
    "upper_edge": "double",
    "n_rows": "bigint",
}

Edges = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Baseline:
    """Training histograms: each feature has n bin edges and n + 1 row counts."""

    edges: Edges
    counts: Mapping[str, Sequence[int]]

    @classmethod
    def from_table(cls, df: DataFrame) -> Baseline:
        """Load a baseline from ``to_table`` output. Raise ``ValueError`` if it has too many rows."""
        max_rows = len(MONITORED_COLUMNS) * MAX_BINS
        rows = df.select(*BASELINE_COLUMNS).limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError(f"a baseline has at most {max_rows} bins")
        edges = {row.feature: [] for row in rows}
        counts = {row.feature: [] for row in rows}
        for row in sorted(rows, key=lambda row: row.bin):
            counts[row.feature].append(row.n_rows)
            if row.upper_edge is not None:
                edges[row.feature].append(row.upper_edge)
        return cls(edges, counts)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and bin. The unbounded last bin has a null ``upper_edge``."""
        rows = (
            (feature, bin_index, edge, count)
            for feature, edges in self.edges.items()
            for bin_index, (edge, count) in enumerate(
                zip([*edges, None], self.counts[feature])
            )
        )
        return create_small_dataframe(spark, rows, BASELINE_COLUMNS)

    def only(self, features: Iterable[str]) -> Baseline:
        """Return a baseline restricted to the given features."""
        edges = {feature: self.edges[feature] for feature in features}
        return Baseline(edges, {feature: self.counts[feature] for feature in edges})


def compute_deciles(
    df: DataFrame, features: Sequence[str] = CONTINUOUS_COLUMNS
) -> DataFrame:
    """Compute exact deciles per column: ``edge`` is its ``ceil(decile * n / 10)``-th smallest value."""
    values_df = df.selectExpr(
        f"posexplode({feature_vector(features)}) AS (slot, value)"
    )
    ranks = [f"({decile} * n + 9) DIV 10" for decile in range(1, 10)]
    return order_statistics(
        values_df.groupBy("slot", "value").count(), ["slot"], ranks
    ).selectExpr(
        f"{feature_name('slot', features)} AS feature",
        "which + 1 AS decile",
        "n",
        "value AS edge",
    )


def compute_bin_edges(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Compute the sorted, distinct bin edges of each column, at most nine per column."""
    edges = {name: set() if name in CONTINUOUS_COLUMNS else {0.0} for name in features}
    for row in compute_deciles(
        df, [name for name in features if name in CONTINUOUS_COLUMNS]
    ).collect():
        edges[row.feature].add(row.edge)
    return {name: sorted(feature_edges) for name, feature_edges in edges.items()}


def build_baseline(scored_df: DataFrame) -> Baseline:
    """Build a baseline from all rows of a feature table with a ``score``, in several scans."""
    edges = compute_bin_edges(scored_df, MONITORED_COLUMNS)
    counts = {
        name: [0] * (len(feature_edges) + 1) for name, feature_edges in edges.items()
    }
    return Baseline(
        edges, counts | dict(compute_histograms(scored_df, edges, []).collect())
    )


def compute_histograms(df: DataFrame, edges: Edges, keys: Sequence[str]) -> DataFrame:
    """Compute a ``counts`` array of rows per bin for each group and ``feature``, including empty bins.

    This is a single aggregation with one state row per group and feature, so it supports streaming.
    """
    count_exprs = ", ".join(
        f"count_if(bin = {bin_index})" for bin_index in range(MAX_BINS)
    )
    bins_per_feature = literals(
        len(feature_edges) + 1 for feature_edges in edges.values()
    )
    return (
        _assign_bins(df, edges, keys)
        .groupBy(*keys, "slot")
        .agg(expr(f"array({count_exprs}) AS counts"))
        .selectExpr(
            *keys,
            f"{feature_name('slot', edges)} AS feature",
            f"slice(counts, 1, array({bins_per_feature})[slot]) AS counts",
        )
    )


def compute_drift(df: DataFrame, baseline: Baseline, keys: Sequence[str]) -> DataFrame:
    """Compute the population stability index ``psi`` per group and feature of a batch or stream.

    Add-one smoothing of both distributions keeps the index finite when a bin is empty.
    """
    expected_proportions = ", ".join(
        f"{literal(name)}, array({literals((n + 1) / (sum(counts) + len(counts)) for n in counts)})"
        for name, counts in baseline.counts.items()
    )
    observed_proportions = (
        "transform(counts, n -> (n + 1) / (n_requests + size(counts)))"
    )
    psi_terms = f"zip_with({observed_proportions}, map({expected_proportions})[feature], (r, b) -> (r - b) * ln(r / b))"
    return (
        compute_histograms(df, baseline.edges, keys)
        .selectExpr("*", "aggregate(counts, 0L, (total, n) -> total + n) AS n_requests")
        .selectExpr(
            *keys,
            "feature",
            "n_requests",
            f"aggregate({psi_terms}, 0D, (a, b) -> a + b) psi",
        )
    )


def churn_by_feature_bin(scored_df: DataFrame) -> DataFrame:
    """Compute the actual and predicted churn rate in each baseline bin of the numeric features."""
    edges = compute_bin_edges(scored_df, NUMERIC_FEATURES)
    agg_exprs = {
        "n_rows": "count(*)",
        "n_left": "count_if(churn = 1)",
        "churn_rate": "avg(churn)",
        "mean_prob": f"avg({SCORE})",
    }
    return (
        _assign_bins(scored_df, edges, ["churn", SCORE])
        .groupBy("slot", "bin")
        .agg(*named_columns(**agg_exprs))
        .selectExpr(f"{feature_name('slot', edges)} AS feature", "bin", *agg_exprs)
    )


def _assign_bins(
    df: DataFrame, edges: Edges, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature, with its ``slot`` (index in ``edges``) and ``bin``."""
    # Transpose the edges: the first edge of every feature, then the second, and so on.
    transposed_edges = zip_longest(*edges.values(), fillvalue=math.inf)
    bin_expr = (
        " + ".join(
            f"int(value > array({literals(nth_edges)})[slot])"
            for nth_edges in transposed_edges
        )
        or "0"
    )
    values_df = df.selectExpr(
        *passthrough_cols, f"posexplode({feature_vector(list(edges))}) AS (slot, value)"
    )
    return values_df.selectExpr(*passthrough_cols, "slot", f"{bin_expr} AS bin")
