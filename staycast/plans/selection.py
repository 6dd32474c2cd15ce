"""Hyperparameter tuning and cross-validation jobs that fit models in parallel."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from staycast.concurrency import run_in_parallel
from staycast.operators.boosting import (
    DEFAULT_PARAMS,
    BoostingParams,
    fit,
    prepare_training_examples,
)
from staycast.operators.comparison import compare_models
from staycast.operators.curves import summary_metrics
from staycast.operators.sampling import holdout_split, with_fold
from staycast.operators.scoring import with_probability
from staycast.plans.training import IS_TRAIN, IS_VALIDATION, USER_AND_LABEL
from staycast.sources.files import create_small_dataframe, write_parquet
from staycast.sources.models import save_model
from staycast.sources.scratch import materialize

TRIAL_COLUMNS = {
    "lr": "double",
    "num_leaves": "int",
    "n_validation": "bigint",
    "log_loss": "double",
    "roc_auc": "double",
    "best": "boolean",
}


def tune(
    features: DataFrame,
    model_path: str,
    rates: Sequence[float] = (0.05, 0.1),
    leaves: Sequence[int] = (4, 10),
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Grid-search learning rate and leaf count on one holdout split, and save the best model.

    Selects the lowest validation log loss, breaking ties by fewer leaves, then lower learning rate.
    """
    spark = features.sparkSession
    split_df = holdout_split(features, seed=params.seed)
    examples = prepare_training_examples(split_df.filter(IS_TRAIN))
    param_grid = {
        f"{num_leaves} leaves at {rate}": replace(
            params, lr=rate, num_leaves=num_leaves
        )
        for num_leaves in sorted(leaves)
        for rate in sorted(rates)
    }
    fit_jobs = (
        partial(fit, examples, trial_params) for trial_params in param_grid.values()
    )
    models = dict(zip(param_grid, run_in_parallel(spark, fit_jobs)))
    trial_metrics = compare_models(split_df.filter(IS_VALIDATION), models).collect()
    losses = {trial.model_name: trial.log_loss for trial in trial_metrics}
    best_name = min(param_grid, key=losses.get)
    save_model(spark, models[best_name], model_path)
    trials = []
    for trial in trial_metrics:
        trial_params = param_grid[trial.model_name]
        result = (
            trial.n_rows,
            trial.log_loss,
            trial.roc_auc,
            trial.model_name == best_name,
        )
        trials.append((trial_params.lr, trial_params.num_leaves, *result))
    return create_small_dataframe(spark, trials, TRIAL_COLUMNS)


def cross_validate(
    features: DataFrame,
    metrics_path: str,
    folds: int = 3,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Run k-fold cross-validation, write per-fold metrics and return the out-of-fold scores."""
    folds_df = materialize(with_fold(features, folds, params.seed))

    def fit_and_score_fold(fold: int) -> DataFrame:
        model = fit(
            prepare_training_examples(folds_df.filter(f"fold != {fold}")), params
        )
        scored = with_probability(folds_df.filter(f"fold = {fold}"), model)
        return materialize(scored.selectExpr(*USER_AND_LABEL, "fold", "prob"))

    jobs = (partial(fit_and_score_fold, fold) for fold in range(folds))
    scores = reduce(DataFrame.union, run_in_parallel(features.sparkSession, jobs))
    predictions = scores.withColumnRenamed("churn", "label")
    write_parquet(summary_metrics(predictions, ["fold"]), metrics_path)
    return scores
