"""Save and load the baseline distributions used to monitor served requests for drift."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import quote
from staycast.model import TreeModel
from staycast.operators.monitoring import (
    BASELINE_COLUMNS,
    MONITORED_COLUMNS,
    SCORE,
    Baseline,
    build_baseline,
)
from staycast.operators.scoring import with_probability
from staycast.sources import editions
from staycast.sources.files import read_parquet, require_complete, write_parquet
from staycast.sources.scratch import materialize


def baseline_job(
    features: DataFrame, model: TreeModel, baseline_path: str
) -> DataFrame:
    """Build and save a baseline from all feature rows and their scores, and return its table."""
    scored = with_probability(features, model, SCORE).select(
        *map(quote, MONITORED_COLUMNS)
    )
    return save_baseline(
        features.sparkSession, build_baseline(materialize(scored)), baseline_path
    )


def save_baseline(spark: SparkSession, baseline: Baseline, path: str) -> DataFrame:
    """Publish a baseline and return its table, atomically replacing any baseline at ``path``."""
    with editions.publishing(spark, path, "baseline") as folder:
        return write_baseline(spark, baseline, folder)


def write_baseline(spark: SparkSession, baseline: Baseline, path: str) -> DataFrame:
    """Write a baseline to a new folder and return its table.

    A baseline has only a few hundred bins, so it is coalesced into a single file.
    """
    return write_parquet(baseline.to_table(spark).coalesce(1), path)


def load_baseline(spark: SparkSession, path: str) -> Baseline:
    """Load the baseline stored at ``path``."""
    path = editions.resolve_path(spark, path)
    require_complete(spark, path)
    return Baseline.from_table(read_parquet(spark, path, BASELINE_COLUMNS))
