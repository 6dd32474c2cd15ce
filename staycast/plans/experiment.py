"""Offline experiment with a 70/20/10 train/validation/test split."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staycast.concurrency import run_in_parallel
from staycast.operators.boosting import (
    DEFAULT_PARAMS,
    BoostingParams,
    fit,
    prepare_training_examples,
)
from staycast.operators.comparison import learning_curve
from staycast.operators.curves import summary_metrics, pr_curve, roc_curve
from staycast.operators.metrics import classification_report, confusion_matrix
from staycast.operators.sampling import three_way_split
from staycast.operators.scoring import with_probability
from staycast.plans.training import (
    IS_TRAIN,
    IS_VALIDATION,
    USER_AND_LABEL,
    TrainingResult,
    to_labelled_predictions,
    write_explanations,
)
from staycast.schema import DEFAULT_SEED
from staycast.sources.files import write_csv, write_parquet
from staycast.sources.models import write_model
from staycast.sources.scratch import materialize

IS_TEST = "split = 'test'"


def split_and_save_test_set(
    features: DataFrame, test_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign train/validation/test splits, write the test set as CSV and return all rows."""
    split_df = three_way_split(features, seed=seed)
    write_csv(split_df.filter(IS_TEST).drop("split"), test_path)
    return split_df


def run_experiment(
    features: DataFrame, output_path: str, params: BoostingParams = DEFAULT_PARAMS
) -> TrainingResult:
    """Split the features, fit a model and write it with its evaluation reports.

    Writes to ``output_path``: ``test_rows`` (CSV), the validation ``learning_curve``, the test
    set's ``confusion_matrix``, ``classification_report``, ``roc_curve``, ``pr_curve``,
    ``contributions`` and ``importance``, the ``run`` record, and finally the ``model``.
    """
    spark = features.sparkSession
    split_df = split_and_save_test_set(
        features, f"{output_path}/test_rows", params.seed
    )
    model = fit(prepare_training_examples(split_df.filter(IS_TRAIN)), params)
    scored = materialize(with_probability(split_df, model))
    test_df = scored.filter(IS_TEST)
    predictions = to_labelled_predictions(test_df)
    group_cols = ["split"]
    run_params = asdict(params) | {"n_features": len(model.features)}
    param_cols = {name: lit(value) for name, value in run_params.items()}

    def write_report(name: str, report: DataFrame) -> None:
        write_parquet(report, f"{output_path}/{name}")

    run_in_parallel(
        spark,
        [
            lambda: write_report(
                "learning_curve", learning_curve(split_df.filter(IS_VALIDATION), model)
            ),
            lambda: write_report(
                "confusion_matrix", confusion_matrix(predictions, group_cols)
            ),
            lambda: write_report(
                "classification_report", classification_report(predictions, group_cols)
            ),
            lambda: write_report("roc_curve", roc_curve(predictions, group_cols)),
            lambda: write_report("pr_curve", pr_curve(predictions, group_cols)),
            lambda: write_report(
                "run", summary_metrics(predictions, group_cols).withColumns(param_cols)
            ),
            lambda: write_explanations(test_df, model, output_path),
        ],
    )
    write_model(spark, model, f"{output_path}/model")
    return TrainingResult(model, scored.selectExpr(*USER_AND_LABEL, "split", "prob"))
