"""End-to-end training and scoring pipelines, built from stages that each write their output."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import literal
from staycast.operators.boosting import DEFAULT_PARAMS, BoostingParams
from staycast.plans.batch_scoring import read_scores, scoring_job
from staycast.plans.preparation import (
    features_job,
    preprocess_job,
    read_features,
    read_preprocessed,
)
from staycast.plans.training import training_job
from staycast.sources import storage
from staycast.sources.editions import resolve_path
from staycast.sources.models import load_model

log = logging.getLogger(__name__)

RETRIES = 2


@dataclass(frozen=True)
class Stage:
    """A pipeline job that is safe to retry, and the path of the last output it writes."""

    name: str
    run: Callable[[], object]
    output_path: str


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], run_id: str | None = None
) -> None:
    """Run the stages sequentially, retrying a failed stage up to ``RETRIES`` times.

    With a ``run_id``, each stage writes a completion marker inside its output, and rerunning with
    the same id resumes at the first stage without one. A new edition of an output has no markers.
    """
    if run_id is not None and not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(
            f"a run id holds only letters, digits, dots and dashes: {run_id!r}"
        )

    def get_marker_path(stage: Stage) -> str:
        return f"{resolve_path(spark, stage.output_path)}/_finished-{run_id}"

    resuming = run_id is not None
    for stage in stages:
        resuming = resuming and storage.exists(spark, get_marker_path(stage))
        if resuming:
            log.info("stage %s of run %s is already finished", stage.name, run_id)
            continue
        _run_with_retries(stage)
        if run_id is not None:
            storage.touch(spark, get_marker_path(stage))


def train_from_raw(
    spark: SparkSession,
    subscribers_path: str,
    calls_path: str,
    preprocessed_path: str,
    features_path: str,
    output_path: str,
    params: BoostingParams = DEFAULT_PARAMS,
    run_id: str | None = None,
) -> DataFrame:
    """Preprocess, encode and train. Returns a one-row summary of the saved model."""
    train = partial(training_job, spark, features_path, output_path, params)
    stages = _preparation(
        spark, subscribers_path, calls_path, preprocessed_path, features_path
    )
    run_stages(spark, [*stages, Stage("train", train, output_path)], run_id)
    run_path = resolve_path(spark, output_path)
    model = load_model(spark, f"{run_path}/model")
    return spark.read.parquet(f"{run_path}/metrics").selectExpr(
        f"{model.trees[0].cover}L AS n_train",
        "n_rows AS n_validation",
        f"{len(model.features)} AS n_features",
        f"{len(model.trees)} AS n_trees",
        "* EXCEPT (split, n_rows)",
    )


def score_from_raw(
    spark: SparkSession,
    subscribers_path: str,
    calls_path: str,
    preprocessed_path: str,
    features_path: str,
    model_path: str,
    scores_path: str,
    model_name: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Preprocess, encode and score. Returns one summary row for each stage's output."""
    score = partial(
        scoring_job, spark, features_path, model_path, scores_path, model_name
    )
    stages = _preparation(
        spark, subscribers_path, calls_path, preprocessed_path, features_path
    )
    run_stages(spark, [*stages, Stage("score", score, scores_path)], run_id)
    summaries = [
        _summarize_stage("preprocess", read_preprocessed(spark, preprocessed_path)),
        _summarize_stage("features", read_features(spark, features_path)),
        _summarize_stage("score", read_scores(spark, scores_path)),
    ]
    return reduce(DataFrame.union, summaries)


def _preparation(
    spark: SparkSession,
    subscribers_path: str,
    calls_path: str,
    preprocessed_path: str,
    features_path: str,
) -> list[Stage]:
    preprocess = partial(
        preprocess_job, spark, subscribers_path, calls_path, preprocessed_path
    )
    encode = partial(features_job, spark, preprocessed_path, features_path)
    return [
        Stage("preprocess", preprocess, preprocessed_path),
        Stage("features", encode, features_path),
    ]


def _run_with_retries(stage: Stage) -> None:
    for attempt in range(1, RETRIES + 1):
        try:
            stage.run()
            return
        except Exception:
            log.warning(
                "attempt %d at stage %s failed", attempt, stage.name, exc_info=True
            )
    stage.run()


def _summarize_stage(stage_name: str, output_df: DataFrame) -> DataFrame:
    return output_df.selectExpr(
        f"{literal(stage_name)} AS stage",
        "count(*) AS n_rows",
        "count(DISTINCT user_id) AS n_users",
        f"{'avg(prob)' if 'prob' in output_df.columns else 'double(NULL)'} AS mean_prob",
    )
