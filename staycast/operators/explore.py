"""Exploratory data analysis: previews, value counts, churn by segment and feature profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from staycast.functions.encoding import FINITE_DURATION, feature_name, feature_vector
from staycast.functions.sql import literal, named_columns, quote
from staycast.operators.ordered import with_row_number


def preview(df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows, ordered by all columns for a deterministic result."""
    return df.orderBy(*map(quote, df.columns)).limit(n_rows)


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and string ``value``, dropping nulls."""
    stack_args = ", ".join(
        f"{literal(name)}, string({quote(name)})" for name in columns
    )
    stacked = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    return stacked.filter("value IS NOT NULL")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value per column and rank by descending frequency."""
    counts = (
        unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
    ranked = with_row_number(counts, ["column_name"], "struct(-n_rows, value)")
    return ranked.selectExpr(*counts.columns, "int(position) AS position")


def churn_by_segment(subscribers: DataFrame, segment_col: str = "state") -> DataFrame:
    """Return the subscriber count, churn count and churn rate per non-null ``segment_col`` value."""
    return (
        subscribers.filter(col(segment_col).isNotNull())
        .groupBy(segment_col)
        .agg(*named_columns(n_total="count(*)", n_left="count_if(churn = 'yes')"))
        .withColumn("churn_rate", expr("n_left / n_total"))
    )


def segments_with_churn(
    subscribers: DataFrame, segment_col: str = "state"
) -> DataFrame:
    """Return subscriber and churn counts for segments with at least one churned subscriber.

    Equivalent to an inner join of the two counts, without the second scan or the join.
    """
    return (
        churn_by_segment(subscribers, segment_col)
        .filter("n_left > 0")
        .drop("churn_rate")
    )


def usage_long(calls: DataFrame) -> DataFrame:
    """Sum and count finite durations for each observed combination of call type and user."""
    return (
        calls.filter("call_type IS NOT NULL AND user_id IS NOT NULL")
        .selectExpr("call_type", "user_id", f"{FINITE_DURATION} AS minutes")
        .groupBy("call_type", "user_id")
        .agg(
            *named_columns(mins="coalesce(sum(minutes), 0D)", n_calls="count(minutes)")
        )
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Compute summary statistics for every feature, grouped by churn label."""
    statistics = {
        "n_rows": "count(*)",
        "n_zero": "count_if(value = 0)",
        "mean": "avg(value)",
        "stddev": "if(count(*) > 1 AND min(value) = max(value), 0D, stddev_samp(value))",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return (
        features.selectExpr(
            "churn AS churn", f"posexplode({feature_vector()}) AS (slot, value)"
        )
        .groupBy("slot", "churn")
        .agg(*named_columns(**statistics))
        .selectExpr(f"{feature_name('slot')} AS feature", "churn", *statistics)
    )
