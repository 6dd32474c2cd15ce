"""Exact ranking metrics and curves.

Every function takes predictions with ``label`` and ``prob`` columns and the grouping keys.
Tied scores are aggregated before the shuffle, and no group is sorted by a single task. The input
is read more than once, so materialize predictions that are expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycast.functions.rates import is_predicted_churn, surprise
from staycast.functions.sql import literal, named_columns
from staycast.operators.joins import lookup_join
from staycast.operators.metrics import filter_valid_predictions, with_rates
from staycast.operators.ordered import UP_TO_HERE, RangeBounds, over, running_sums

_SCORE_DESCENDING = "-prob"
_FPR = "fp / fp_total"
_TPR = "tp / tp_total"
_PRECISION = "tp / (tp + fp)"


def score_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positive (``pos``) and negative (``neg``) labels per group and distinct score."""
    label_counts = named_columns(pos="count_if(label = 1)", neg="count_if(label = 0)")
    return (
        filter_valid_predictions(predictions).groupBy(*keys, "prob").agg(*label_counts)
    )


def operating_points(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return score counts with ``tp`` and ``fp`` at or above each score, and its rank as ``point``."""
    sum_exprs = {"tp": "pos", "fp": "neg", "point": "1"}
    return running_sums(
        score_counts(predictions, keys), keys, _SCORE_DESCENDING, sum_exprs
    )


def quality(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc``, ``log_loss``, class counts and decision-threshold rates per group.

    AUC is the fraction of correctly ranked (positive, negative) pairs, with ties counting half, and
    is null if a class is absent. A window counts the pairs within each slice of the score range.
    Pairs across slices are derived from the slice totals alone, so no join is needed.
    """
    sliced = RangeBounds(
        score_counts(predictions, keys), keys, _SCORE_DESCENDING
    ).slices()
    slice_keys = [*keys, "_slice"]
    per_slice = (
        sliced.selectExpr(
            "*", f"sum(pos) {over(slice_keys, _SCORE_DESCENDING, UP_TO_HERE)} AS ahead"
        )
        .groupBy(*slice_keys)
        .agg(
            *named_columns(
                pos="sum(pos)",
                neg="sum(neg)",
                tp=f"sum(if({is_predicted_churn()}, pos, 0))",
                fp=f"sum(if({is_predicted_churn()}, neg, 0))",
                loss=f"sum(pos * {surprise('prob')} + neg * {surprise('1 - prob')})",
                pairs="sum(neg * (ahead - pos / 2))",
            )
        )
    )
    per_group = (
        per_slice.selectExpr(
            "*", f"sum(pos) {over(keys, '_slice', UP_TO_HERE)} - pos AS ahead"
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                n_positive="sum(pos)",
                n_negative="sum(neg)",
                n_rows="sum(pos + neg)",
                tp="sum(tp)",
                fp="sum(fp)",
                fn="sum(pos - tp)",
                tn="sum(neg - fp)",
                log_loss="sum(loss) / sum(pos + neg)",
                roc_auc="try_divide(sum(pairs + double(neg) * ahead), double(sum(pos)) * sum(neg))",
            )
        )
    )
    return with_rates(per_group)


def average_precision(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum precision weighted by the increase in recall. Null for groups with no positives."""
    agg_exprs = named_columns(
        n_rows="sum(pos + neg)",
        n_positive="sum(pos)",
        average_precision=f"try_divide(sum(pos * ({_PRECISION})), sum(pos))",
    )
    return operating_points(predictions, keys).groupBy(*keys).agg(*agg_exprs)


def summary_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count and the six metrics a training run records. ``keys`` must not be empty."""
    avg_precision = average_precision(predictions, keys).select(
        *keys, "average_precision"
    )
    return lookup_join(quality(predictions, keys), avg_precision, keys).select(
        *keys,
        "n_rows",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "average_precision",
    )


def roc_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return false and true positive rates at each distinct score, for groups with both classes."""
    points = operating_points(predictions, keys).filter("tp_total > 0 AND fp_total > 0")
    return _prepend_origin(points, keys, fpr=(_FPR, 0.0), tpr=(_TPR, 0.0))


def pr_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision and recall at each distinct score, for groups with at least one positive."""
    points = operating_points(predictions, keys).filter("tp_total > 0")
    return _prepend_origin(
        points, keys, precision=(_PRECISION, 1.0), recall=(_TPR, 0.0)
    )


def downsample_curves(
    predictions: DataFrame, keys: Sequence[str], steps: int = 100
) -> DataFrame:
    """Return at most ``2 * steps + 1`` exact ROC and PR points, for groups with both classes.

    Keeps the highest score and every score at which a rate reaches the next multiple of
    ``1 / steps``, so each dropped point is within one step of the preceding retained point.
    """
    crosses_step = " OR ".join(
        f"({steps} * {cumulative_col}) DIV nullif({cumulative_col}_total, 0)"
        f" > ({steps} * ({cumulative_col} - {count_col})) DIV nullif({cumulative_col}_total, 0)"
        for cumulative_col, count_col in (("tp", "pos"), ("fp", "neg"))
    )
    return (
        operating_points(predictions, keys)
        .filter(f"tp_total > 0 AND fp_total > 0 AND (point = 1 OR {crosses_step})")
        .select(
            *keys,
            *named_columns(threshold="prob", fpr=_FPR, tpr=_TPR, precision=_PRECISION),
        )
    )


def lift_by_decile(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute lift and cumulative recall per score decile. Tied scores share a decile."""
    decile = "int(1 + (10 * (tp + fp - pos - neg)) DIV (tp_total + fp_total))"
    overall_rate = "max(tp_total) / max(tp_total + fp_total)"
    return (
        operating_points(predictions, keys)
        .withColumn("decile", expr(decile))
        .groupBy(*keys, "decile")
        .agg(
            *named_columns(
                n_rows="sum(pos + neg)",
                n_positive="sum(pos)",
                lift=f"try_divide(sum(pos) / sum(pos + neg), {overall_rate})",
                cumulative_recall="try_divide(max(tp), max(tp_total))",
            )
        )
    )


def _prepend_origin(
    points: DataFrame, keys: Sequence[str], **axes: tuple[str, float]
) -> DataFrame:
    """Build a curve with point 0 before the first score. Each axis is (expression, value at 0)."""
    point_expr = ", ".join(
        f"{expression} AS {axis}" for axis, (expression, _) in axes.items()
    )
    origin_expr = ", ".join(
        f"{literal(start)} AS {axis}" for axis, (_, start) in axes.items()
    )
    point_expr = f"struct(point, prob AS threshold, {point_expr})"
    origin_expr = f"struct(0L AS point, double(NULL) AS threshold, {origin_expr})"
    rows_expr = (
        f"if(point = 1, array({origin_expr}, {point_expr}), array({point_expr}))"
    )
    return points.selectExpr(*keys, f"inline({rows_expr})")
