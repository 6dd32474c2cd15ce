"""Persisted training run history and the associated model artefacts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from staycast.model import TreeModel
from staycast.operators.history import latest_successful_runs
from staycast.schema import TABLE_SCHEMAS
from staycast.sources.editions import append_batch_idempotently
from staycast.sources.files import read_parquet
from staycast.sources.models import load_model

RUNS = "training_runs"
PREDICTIONS = "run_predictions"
METRICS = "run_metrics"


@dataclass(frozen=True)
class RunHistory:
    """A directory of append-only Parquet tables, with one subdirectory per saved model.

    The run and prediction tables match the input tables' names and schemas, so any query on past
    runs can also read this directory. ``run_metrics`` covers the runs that were trained here.
    """

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read the current contents of the ``RUNS``, ``PREDICTIONS`` or ``METRICS`` table."""
        path = f"{self.path}/{name}.parquet"
        if name == METRICS:
            return self.spark.read.parquet(path)
        return read_parquet(self.spark, path, TABLE_SCHEMAS[name])

    def append(self, name: str, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` to a table, skipping the write if ``batch_id`` was already appended."""
        append_batch_idempotently(df, f"{self.path}/{name}.parquet", batch_id)

    def runs_of(self, workflow_id: str) -> DataFrame:
        """Return all runs of a workflow, regardless of status."""
        return self.table(RUNS).filter(col("workflow_id") == workflow_id)

    def latest_success(self, workflow_id: str) -> Row:
        """Return the ``run_id`` and ``artefact_id`` of a workflow's latest successful run.

        Raises ``LookupError`` if there is no such run or it has no saved model.
        """
        run = latest_successful_runs(self.runs_of(workflow_id)).first()
        if run is None:
            raise LookupError(f"workflow {workflow_id!r} has no successful run")
        if run.artefact_id is None:
            raise LookupError(
                f"run {run.run_id!r} of workflow {workflow_id!r} stored no model"
            )
        return run

    def artefact_path(self, artefact_id: str) -> str:
        """Return the directory for an artefact's ``model`` and ``baseline``, escaping its id."""
        escaped_id = "".join(
            c if c.isascii() and c.isalnum() or c == "-" else f"+{ord(c):x}+"
            for c in artefact_id
        )
        return f"{self.path}/artefacts/{escaped_id or '+'}"

    def model(self, artefact_id: str) -> TreeModel:
        """Load the model saved under ``artefact_id``."""
        return load_model(self.spark, f"{self.artefact_path(artefact_id)}/model")
