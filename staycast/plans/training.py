"""Training jobs that use an 80/20 train/validation split of the subscribers."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staycast.concurrency import run_in_parallel
from staycast.model import TreeModel
from staycast.operators.boosting import (
    DEFAULT_PARAMS,
    BoostingParams,
    extend,
    fit,
    prepare_training_examples,
)
from staycast.operators.curves import summary_metrics
from staycast.operators.explain import explain, importance
from staycast.operators.monitoring import SCORE, build_baseline
from staycast.operators.sampling import holdout_split_with_counts
from staycast.operators.scoring import with_probabilities, with_probability
from staycast.plans.baseline import write_baseline
from staycast.plans.preparation import read_features
from staycast.sources.editions import publishing
from staycast.sources.files import require_no_path_overlap, write_parquet
from staycast.sources.models import load_model, save_model, write_model
from staycast.sources.scratch import materialize

IS_TRAIN = "split = 'train'"
IS_VALIDATION = "split = 'validation'"
USER_AND_LABEL = ("User_id AS user_id", "Churn AS churn")
TRAINING_RUN = "training-run"


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its per-row scores (``user_id``, ``churn``, ``split`` and ``prob``)."""

    model: TreeModel
    scores: DataFrame


def fit_on_holdout(
    features: DataFrame, params: BoostingParams, previous: TreeModel | None = None
) -> tuple[DataFrame, TreeModel]:
    """Return the features with a ``split`` column, and a model fitted on the training split only.

    If ``previous`` is given, the new trees are appended to that model.
    """
    split_df, counts = holdout_split_with_counts(features, seed=params.seed)
    if previous:
        return split_df, extend(
            split_df.filter(IS_TRAIN), previous, params, counts["train"]
        )
    return split_df, fit(
        prepare_training_examples(split_df.filter(IS_TRAIN), n_rows=counts["train"]),
        params,
    )


def training_job(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    params: BoostingParams = DEFAULT_PARAMS,
) -> TrainingResult:
    """Train a model on the feature CSV and save it with its metrics, explanations and baseline.

    The run consists of the ``model`` and the tables ``validation``, ``metrics``, ``contributions``,
    ``importance`` and ``baseline``. They are published atomically as a new edition of
    ``output_path``, so a failed run leaves the previous one intact.
    """
    features = read_features(spark, features_path)
    with publishing(spark, output_path, TRAINING_RUN) as folder:
        return write_run(features, folder, params)


def write_run(
    features: DataFrame,
    folder: str,
    params: BoostingParams,
    previous: TreeModel | None = None,
) -> TrainingResult:
    """Fit a model or extend ``previous``, and write it with all its reports to a new folder."""
    spark = features.sparkSession
    split_df, model = fit_on_holdout(features, params, previous)
    scored = materialize(with_probability(split_df, model))
    validation_df = scored.filter(IS_VALIDATION)

    def evaluate() -> None:
        predictions = write_parquet(
            to_labelled_predictions(validation_df), f"{folder}/validation"
        )
        write_parquet(summary_metrics(predictions, ["split"]), f"{folder}/metrics")

    def store_baseline() -> None:
        baseline = build_baseline(scored.withColumnRenamed("prob", SCORE))
        write_baseline(spark, baseline, f"{folder}/baseline")

    store_explanations = partial(write_explanations, validation_df, model, folder)
    store_model = partial(write_model, spark, model, f"{folder}/model")
    run_in_parallel(spark, [evaluate, store_baseline, store_explanations, store_model])
    return TrainingResult(model, scored.selectExpr(*USER_AND_LABEL, "split", "prob"))


def to_labelled_predictions(scored: DataFrame) -> DataFrame:
    """Project scored feature rows to the schema expected by the metric functions."""
    return scored.selectExpr("split", "User_id AS user_id", "Churn AS label", "prob")


def explain_rows(scored: DataFrame, model: TreeModel) -> DataFrame:
    """Return each scored row with its features, their contributions and the model's base value."""
    explained = explain(scored, model, ["user_id", "churn", "prob"])
    return explained.withColumn("base_value", lit(model.base_value))


def write_explanations(scored: DataFrame, model: TreeModel, output_path: str) -> None:
    """Write per-row feature ``contributions`` and the aggregated feature ``importance``."""
    explained = explain_rows(scored, model)
    contributions = write_parquet(explained, f"{output_path}/contributions")
    write_parquet(importance(contributions, model), f"{output_path}/importance")


def warm_start(
    features: DataFrame,
    model_path: str,
    previous_path: str | None = None,
    previous_name: str | None = None,
    added_trees: int = 20,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Add trees to the model at ``previous_path``, or train from scratch if no path is given.

    The model is saved to ``model_path``. Returns every row's split and its probability before
    and after training; ``prob_before`` is null when training from scratch.
    """
    spark = features.sparkSession
    if previous_path:
        require_no_path_overlap(spark, model_path, previous_path)
        previous = load_model(spark, previous_path, previous_name)
        split_df, model = fit_on_holdout(
            features, replace(params, n_estimators=added_trees), previous
        )
        scored = with_probabilities(
            split_df, {"prob_before": previous, "prob_after": model}
        )
    else:
        split_df, model = fit_on_holdout(features, params)
        scored = with_probability(split_df, model, "prob_after")
        scored = scored.withColumn("prob_before", lit(None).cast("double"))
    save_model(spark, model, model_path)
    return scored.selectExpr(*USER_AND_LABEL, "split", "prob_before", "prob_after")
