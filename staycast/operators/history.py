"""Training run history: latest models, release gates and quality regressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from staycast.functions.encoding import OTHER_STATE, is_finite, is_known_category
from staycast.functions.sql import named_columns
from staycast.operators.curves import quality
from staycast.operators.joins import lookup_join
from staycast.operators.metrics import (
    confusion_counts,
    filter_valid_predictions,
    with_rates,
)
from staycast.operators.ordered import preceding_maxima
from staycast.schema import STATES
from staycast.sources.scratch import materialize

SUCCEEDED = "status = 'Succeeded'"
GATE_RESULT_COLUMNS = ("n_rows", "accuracy", "precision", "recall", "passed")


def latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Return each workflow's latest successful run. Null times rank lowest; ties use the highest ID."""
    return (
        runs.filter(SUCCEEDED)
        .groupBy("workflow_id")
        .agg(
            expr("max(struct(updated_at, entity_id AS run_id, artefact_id)) AS newest")
        )
        .select(
            "workflow_id", "newest.run_id", "newest.updated_at", "newest.artefact_id"
        )
    )


def workflows_without_success(runs: DataFrame) -> DataFrame:
    """Return workflows that have no successful run, with their run counts."""
    return (
        runs.groupBy("workflow_id")
        .agg(*named_columns(n_runs="count(*)", n_succeeded=f"count_if({SUCCEEDED})"))
        .filter("n_succeeded = 0")
        .select("workflow_id", "n_runs")
    )


def evaluate_release_gate(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Evaluate the gate for each workflow's latest saved model. Models without predictions fail."""
    latest_runs = latest_successful_runs(runs.filter("artefact_id IS NOT NULL"))
    counts = confusion_counts(filter_valid_predictions(predictions), ["run_id"])
    return (
        with_rates(latest_runs.join(counts, "run_id", "left"))
        .fillna(0, ["n_rows"])
        .select("workflow_id", "run_id", "artefact_id", *GATE_RESULT_COLUMNS)
    )


def evaluate_gate_by_state(predictions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Evaluate the release gate for each run and state.

    Each user is assigned their alphabetically first known state, so no prediction counts twice.
    Predictions are pre-aggregated per run and user, so a hot or null user ID cannot skew the join.
    """
    user_states = (
        subscribers.filter(is_known_category("state", STATES))
        .groupBy("user_id")
        .agg(F.min("state").alias("state"))
    )
    by_user = confusion_counts(
        filter_valid_predictions(predictions), ["run_id", "user_id"]
    )
    by_state = (
        lookup_join(by_user, user_states, ["user_id"])
        .fillna(OTHER_STATE, ["state"])
        .groupBy("run_id", "state")
        .agg(*(F.sum(name).alias(name) for name in ("tp", "fp", "fn", "tn", "n_rows")))
    )
    return with_rates(by_state).select("run_id", "state", *GATE_RESULT_COLUMNS)


def with_auc(
    runs: DataFrame, predictions: DataFrame, extra_metrics: Sequence[str] = ()
) -> DataFrame:
    """Add ``roc_auc`` and ``extra_metrics`` to ``runs``, which must be unique on ``run_id``."""
    run_predictions = predictions.join(runs.select("run_id"), "run_id", "left_semi")
    metrics = quality(run_predictions, ["run_id"]).select(
        "run_id", "roc_auc", *extra_metrics
    )
    return runs.join(metrics, "run_id", "left")


def quality_trend(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each successful run's AUC with the previous and best earlier AUC in its workflow."""
    evaluated = _evaluated_runs(runs.filter("updated_at IS NOT NULL"), predictions)
    timeline = materialize(
        evaluated.select("workflow_id", "updated_at", "run_id", "roc_auc")
    )
    max_exprs = {
        "previous": "struct(updated_at, run_id, roc_auc)",
        "best_earlier_auc": "roc_auc",
    }
    sort_key = "struct(unix_micros(updated_at), run_id)"
    return preceding_maxima(timeline, ["workflow_id"], sort_key, max_exprs).selectExpr(
        "run_id",
        "workflow_id",
        "roc_auc",
        "previous.run_id AS previous_run_id",
        "previous.roc_auc AS previous_auc",
        "best_earlier_auc",
    )


def parameter_leaderboard(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the mean AUC, best AUC and number of passing runs per complete hyperparameter set."""
    runs_with_params = runs.filter(
        f"{is_finite('params.lr')}"
        " AND params.num_leaves IS NOT NULL AND params.n_estimators IS NOT NULL"
    )
    return (
        _evaluated_runs(runs_with_params, predictions)
        .groupBy("params.lr", "params.num_leaves", "params.n_estimators")
        .agg(
            *named_columns(
                n_runs="count(*)",
                mean_auc="avg(roc_auc)",
                best_auc="max(roc_auc)",
                n_passed="count_if(passed)",
            )
        )
    )


def _evaluated_runs(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return successful runs with a non-null AUC. Unsuccessful runs' predictions are never ranked."""
    successful_runs = runs.filter(SUCCEEDED).withColumnRenamed("entity_id", "run_id")
    return with_auc(successful_runs, predictions, ["passed"]).filter(
        "roc_auc IS NOT NULL"
    )
