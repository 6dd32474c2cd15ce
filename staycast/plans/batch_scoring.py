"""Batch scoring of active subscribers."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from staycast.operators.scoring import with_probability
from staycast.plans.preparation import read_features
from staycast.schema import SCORE_FILE_SCHEMA
from staycast.sources.editions import resolve_committed_path, publishing
from staycast.sources.files import read_csv, require_no_path_overlap, write_csv
from staycast.sources.models import load_model

log = logging.getLogger(__name__)


def scoring_job(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    scores_path: str,
    model_name: str | None = None,
) -> int:
    """Score the active rows of the feature CSV, write the score CSV and return its row count."""
    require_no_path_overlap(spark, scores_path, features_path, model_path)
    active_df = read_features(spark, features_path).filter("Churn = 0")
    model = load_model(spark, model_path, model_name)
    n_active = write_scores(with_probability(active_df, model), scores_path)
    log.info("scored %d active subscribers into %s", n_active, scores_path)
    return n_active


def write_scores(scored: DataFrame, scores_path: str) -> int:
    """Publish ``user_id`` and ``prob`` as the score CSV, counting the rows as they are written."""
    observation = Observation()
    scores = scored.selectExpr("user_id AS User_id", "prob AS Prob")
    with publishing(scored.sparkSession, scores_path, "score-table") as folder:
        write_csv(scores.observe(observation, count("*").alias("rows")), folder)
    return observation.get["rows"]


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """Read the score CSV into ``user_id`` and ``prob`` columns."""
    return read_csv(
        spark, resolve_committed_path(spark, scores_path), SCORE_FILE_SCHEMA
    ).toDF("user_id", "prob")
