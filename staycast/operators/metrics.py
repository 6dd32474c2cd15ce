"""Classification metrics computed from counts and sums in a single aggregation, without sorting.

Every function takes predictions with ``label`` and ``prob`` columns and the columns to group by.
Rows without a 0/1 label and a probability within [0, 1] are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycast.functions.rates import (
    IS_VALID_PREDICTION,
    PASSES_RELEASE_GATE,
    is_predicted_churn,
    classification_rates,
    surprise,
)
from staycast.functions.sql import named_columns
from staycast.schema import DECISION_THRESHOLD

SWEEP_PERCENTS = tuple(range(5, 100, 5))


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a 0/1 label and a probability within [0, 1]."""
    return predictions.filter(IS_VALID_PREDICTION)


def with_predicted_class(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``predicted``: 1 above the threshold, else 0; null unless ``prob`` lies within [0, 1]."""
    predicted_churn = is_predicted_churn("prob", threshold)
    return scored_df.withColumn(
        "predicted", expr(f"if(prob BETWEEN 0 AND 1, int({predicted_churn}), NULL)")
    )


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn``, ``tn``, their sum ``n_rows``, and ``n_skipped`` per group."""
    predicted_churn = is_predicted_churn("prob", threshold)
    return (
        predictions.selectExpr(
            *keys, f"if({IS_VALID_PREDICTION}, label = 1, NULL) AS left_us", "prob"
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                tp=f"count_if(left_us AND {predicted_churn})",
                fp=f"count_if(NOT left_us AND {predicted_churn})",
                fn=f"count_if(left_us AND NOT {predicted_churn})",
                tn=f"count_if(NOT left_us AND NOT {predicted_churn})",
                n_rows="count(left_us)",
                n_skipped="count_if(left_us IS NULL)",
            )
        )
    )


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, F1 and the release gate flag ``passed`` to confusion counts."""
    return counts_df.select(
        "*", *named_columns(**classification_rates(), passed=PASSES_RELEASE_GATE)
    )


def binary_metrics(
    predictions: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and rates per group, including groups with no valid rows."""
    return with_rates(confusion_counts(predictions, keys, threshold))


def confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per group, by actual and predicted class. Empty cells have a count of 0."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)"
    return confusion_counts(filter_valid_predictions(predictions), keys).selectExpr(
        *keys, stack_expr
    )


def classification_report(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return five rows per group: each class, accuracy, and macro and support-weighted averages."""
    negative_rates = classification_rates(tp="tn", fp="fn", fn="fp", tn="tp")
    positive_rates = classification_rates()

    def build_report_row(
        name: str, negative_weight: str, positive_weight: str, support: str
    ) -> str:
        weighted_means = (
            f"({negative_weight} * {negative_rates[metric]} + {positive_weight} * {positive_rates[metric]})"
            f" / ({negative_weight} + {positive_weight})"
            for metric in ("precision", "recall", "f1")
        )
        return f"'{name}', {', '.join(weighted_means)}, {support}"

    report_rows = [
        build_report_row("0", "1", "0", "tn + fp"),
        build_report_row("1", "0", "1", "tp + fn"),
        f"'accuracy', NULL, NULL, {positive_rates['accuracy']}, n_rows",
        build_report_row("macro avg", "1", "1", "n_rows"),
        build_report_row("weighted avg", "(tn + fp)", "(tp + fn)", "n_rows"),
    ]
    return confusion_counts(filter_valid_predictions(predictions), keys).selectExpr(
        *keys,
        f"stack({len(report_rows)}, {', '.join(report_rows)}) AS (line, precision, recall, f1, support)",
    )


def log_loss(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean binary cross-entropy of each group."""
    loss = surprise("if(label = 1, prob, 1 - prob)")
    agg_exprs = named_columns(n_rows="count(*)", log_loss=f"avg({loss})")
    return filter_valid_predictions(predictions).groupBy(*keys).agg(*agg_exprs)


def threshold_sweep(
    predictions: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute confusion counts and rates per group at each decision threshold, given in percent."""
    agg_exprs = {"leavers": "count_if(label = 1)", "stayers": "count_if(label = 0)"}
    for percent in percents:
        predicted_churn = is_predicted_churn("prob", percent / 100)
        agg_exprs[f"tp{percent}"] = f"count_if(label = 1 AND {predicted_churn})"
        agg_exprs[f"fp{percent}"] = f"count_if(label = 0 AND {predicted_churn})"
    stack_args = ", ".join(
        f"{percent}, tp{percent}, fp{percent}" for percent in percents
    )
    return with_rates(
        filter_valid_predictions(predictions)
        .groupBy(*keys)
        .agg(*named_columns(**agg_exprs))
        .selectExpr("*", f"stack({len(percents)}, {stack_args}) AS (percent, tp, fp)")
        .selectExpr(
            *keys, "percent", "tp", "fp", "leavers - tp AS fn", "stayers - fp AS tn"
        )
    )


def calibration(
    predictions: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed churn rate in equal-width score bins."""
    return (
        filter_valid_predictions(predictions)
        .withColumn("bin", expr(f"int(least(floor({n_bins} * prob), {n_bins - 1}))"))
        .groupBy(*keys, "bin")
        .agg(
            *named_columns(
                n_rows="count(*)", mean_prob="avg(prob)", positive_rate="avg(label)"
            )
        )
    )
