"""Training runs tracked in the run history, optionally warm-started from an earlier run's model."""

import logging
import time
import uuid
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, timestamp_seconds

from staycast.operators.boosting import DEFAULT_PARAMS, BoostingParams
from staycast.plans.preparation import read_features
from staycast.plans.training import TRAINING_RUN, write_run
from staycast.schema import TABLE_SCHEMAS
from staycast.sources import editions
from staycast.sources.files import read_parquet, require_no_path_overlap
from staycast.sources.history import METRICS, PREDICTIONS, RUNS, RunHistory
from staycast.sources.models import load_model, write_model

log = logging.getLogger(__name__)


def open_history(
    spark: SparkSession, runs_path: str, predictions_path: str, history_path: str
) -> RunHistory:
    """Open a run history, seeding it with the existing runs and predictions on first use."""
    require_no_path_overlap(spark, history_path, runs_path, predictions_path)
    history = RunHistory(spark, history_path)
    for name, path in ((PREDICTIONS, predictions_path), (RUNS, runs_path)):
        history.append(
            name, read_parquet(spark, path, TABLE_SCHEMAS[name]), "beginning"
        )
    return history


def adopt_model(
    spark: SparkSession,
    history_path: str,
    workflow_id: str,
    model_path: str,
    model_name: str | None = None,
) -> str:
    """Import an external model for a workflow's latest successful run; return its artefact id."""
    history = RunHistory(spark, history_path)
    model = load_model(spark, model_path, model_name)
    artefact_id = history.latest_success(workflow_id).artefact_id

    def write_artefact(folder: str) -> None:
        write_model(spark, model, f"{folder}/model")

    editions.write_if_absent(
        spark, history.artefact_path(artefact_id), TRAINING_RUN, write_artefact
    )
    return artefact_id


def train_and_record(
    spark: SparkSession,
    features_path: str,
    history_path: str,
    workflow_id: str,
    run_id: str,
    params: BoostingParams = DEFAULT_PARAMS,
    continue_workflow: str | None = None,
    added_trees: int = 20,
) -> str:
    """Train a model, record the run in the history and return the model's artefact id.

    With ``continue_workflow``, warm-start from that workflow's latest successful run and add
    ``added_trees`` trees. The run is marked ``Succeeded`` only after its model, predictions and
    metrics are written. If training fails, it is marked ``Failed`` and a retry needs a new run id.
    Rerunning an interrupted run completes it, and rerunning a successful one is a no-op.
    """
    history = RunHistory(spark, history_path)
    if existing := history.table(RUNS).filter(col("entity_id") == run_id).first():
        if (existing.workflow_id, existing.status) != (workflow_id, "Succeeded"):
            raise ValueError(
                f"run {run_id!r} of {existing.workflow_id!r} is {existing.status}"
            )
        log.info("run %s is already recorded", run_id)
        return existing.artefact_id

    artefact_id = f"model-{uuid.uuid5(uuid.NAMESPACE_OID, run_id).hex}"
    path = history.artefact_path(artefact_id)
    if editions.get_latest_edition(spark, path) is None:
        parent_run = continue_workflow and history.latest_success(continue_workflow)
        parent_model = history.model(parent_run.artefact_id) if parent_run else None
        params = replace(params, n_estimators=added_trees) if parent_run else params
        run = {
            "run_id": run_id,
            "workflow_id": workflow_id,
            "began": time.time(),
            "params": asdict(params),
            "parent_run_id": parent_run.run_id if parent_run else None,
            "parent_artefact_id": parent_run.artefact_id if parent_run else None,
        }
        try:
            with editions.publishing(spark, path, TRAINING_RUN, **run) as folder:
                write_run(
                    read_features(spark, features_path), folder, params, parent_model
                )
        except Exception:
            history.append(RUNS, _run_row(history, run, "Failed", None), artefact_id)
            raise
    _record_success(history, editions.get_latest_edition(spark, path), artefact_id)
    return artefact_id


def _record_success(history: RunHistory, run: dict, artefact_id: str) -> None:
    def read_run_table(name: str, *id_cols: str) -> DataFrame:
        table = history.spark.read.parquet(f"{run['folder']}/{name}").drop("split")
        return table.select(
            *(lit(run[key]).cast("string").alias(key) for key in id_cols), "*"
        )

    metrics = read_run_table("metrics", "run_id", "parent_run_id", "parent_artefact_id")
    history.append(PREDICTIONS, read_run_table("validation", "run_id"), artefact_id)
    history.append(METRICS, metrics, artefact_id)
    history.append(RUNS, _run_row(history, run, "Succeeded", artefact_id), artefact_id)


def _run_row(
    history: RunHistory, run: dict, status: str, artefact_id: str | None
) -> DataFrame:
    """Build the run's row with the latest ``updated_at`` in its workflow, even under clock skew."""
    param_cols = (
        lit(run["params"][name]) for name in ("lr", "num_leaves", "n_estimators")
    )
    exprs = {
        "entity_id": lit(run["run_id"]),
        "workflow_id": lit(run["workflow_id"]),
        "status": lit(status),
        "created_at": timestamp_seconds(lit(run["began"])),
        "updated_at": expr("greatest(now(), max(updated_at) + INTERVAL 1 SECOND)"),
        "artefact_id": lit(artefact_id),
        "params": struct(*param_cols),
    }
    columns = (
        exprs[name].cast(dtype).alias(name)
        for name, dtype in TABLE_SCHEMAS[RUNS].items()
    )
    return history.runs_of(run["workflow_id"]).agg(*columns)
