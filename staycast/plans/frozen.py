"""Pinned copies of the model and baseline, stored alongside a stateful job's state.

Stored counts and scores are only valid for the bins and model that produced them. A stateful job
therefore snapshots both on its first run and keeps using the snapshots even if the originals
change. To switch to a new model, start the job with a new output folder.
"""

from pyspark.sql import SparkSession

from staycast.model import TreeModel
from staycast.operators.monitoring import Baseline
from staycast.plans.baseline import load_baseline, write_baseline
from staycast.sources.editions import resolve_path, write_if_absent
from staycast.sources.models import load_model, write_model


def load_pinned_model(
    spark: SparkSession, output_path: str, model_path: str, model_name: str | None
) -> TreeModel:
    """Load the model for the job at ``output_path``, pinning it on first use."""

    def write_snapshot(folder: str) -> None:
        write_model(spark, load_model(spark, model_path, model_name), folder)

    return load_model(
        spark, write_if_absent(spark, f"{output_path}/_frozen", "model", write_snapshot)
    )


def load_pinned_model_and_baseline(
    spark: SparkSession,
    output_path: str,
    model_path: str,
    model_name: str | None,
    baseline_path: str,
) -> tuple[TreeModel, Baseline]:
    """Load the model and baseline for the job at ``output_path``, pinning them on first use."""

    def write_snapshot(folder: str) -> None:
        model_source = resolve_path(spark, model_path)
        baseline_source = resolve_path(spark, baseline_path)
        write_model(
            spark, load_model(spark, model_source, model_name), f"{folder}/model"
        )
        write_baseline(
            spark, load_baseline(spark, baseline_source), f"{folder}/baseline"
        )

    folder = write_if_absent(
        spark, f"{output_path}/_frozen", "model-and-baseline", write_snapshot
    )
    return load_model(spark, f"{folder}/model"), load_baseline(
        spark, f"{folder}/baseline"
    )
