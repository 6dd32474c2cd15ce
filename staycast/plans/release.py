"""Release gate that validates a workflow's latest model before deployment."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from staycast.operators.history import latest_successful_runs
from staycast.operators.metrics import binary_metrics
from staycast.schema import RELEASE_THRESHOLDS, TABLE_SCHEMAS
from staycast.sources.files import read_parquet

log = logging.getLogger(__name__)


class ReleaseGateError(Exception):
    """Raised when a workflow has no model or its latest model misses the release thresholds."""


def approve_release(
    spark: SparkSession, runs_path: str, predictions_path: str, workflow_id: str
) -> str:
    """Return the id of a workflow's latest model, or raise if it misses the release thresholds."""
    runs = read_parquet(spark, runs_path, TABLE_SCHEMAS["training_runs"])
    workflow_runs = runs.filter(col("workflow_id") == workflow_id).filter(
        "artefact_id IS NOT NULL"
    )
    latest_run = latest_successful_runs(workflow_runs).first()
    if latest_run is None:
        raise ReleaseGateError(
            f"workflow {workflow_id!r} has no successful run that stored a model"
        )
    predictions = read_parquet(
        spark, predictions_path, TABLE_SCHEMAS["run_predictions"]
    )
    metrics = binary_metrics(
        predictions.filter(col("run_id") == latest_run.run_id), []
    ).first()
    summary = ", ".join(
        f"{m} {metrics[m]:.3f} (bar {threshold})"
        for m, threshold in RELEASE_THRESHOLDS.items()
    )
    if not metrics.passed:
        raise ReleaseGateError(f"model {latest_run.artefact_id} is too weak: {summary}")
    log.info("model %s may be released: %s", latest_run.artefact_id, summary)
    return latest_run.artefact_id
