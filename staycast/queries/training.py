"""Queries that train new models on the current subscriber data."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from staycast.operators import comparison
from staycast.operators.boosting import DEFAULT_PARAMS, fit, prepare_training_examples
from staycast.operators.history import evaluate_release_gate, with_auc
from staycast.operators.metrics import log_loss
from staycast.operators.sampling import three_way_split
from staycast.operators.scoring import with_probabilities, with_probability
from staycast.plans import chains, recorded_runs, selection, training
from staycast.plans.batch_scoring import write_scores
from staycast.plans.experiment import run_experiment
from staycast.plans.preparation import read_features
from staycast.queries.dataset import CURRENT, Dataset
from staycast.sources.files import create_small_dataframe, write_csv
from staycast.sources.history import METRICS, PREDICTIONS, RUNS, RunHistory
from staycast.sources.models import load_model, build_node_table, save_model
from staycast.sources.scratch import materialize, create_scratch_folder

# The recurring training workflow whose latest successful run provides the production model.
WORKFLOW = "retention-national"

GENERATION_COLUMNS = {
    "generation": "int",
    "run_id": "string",
    "artefact_id": "string",
    "parent_run_id": "string",
    "parent_artefact_id": "string",
    "n_trees": "int",
    "n_runs": "bigint",
    "n_logged": "bigint",
    "loss_before": "double",
    "loss_after": "double",
}


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on all subscribers, and return the model as a node table."""
    model = fit(
        prepare_training_examples(materialize(Dataset(spark, data_dir).features())),
        DEFAULT_PARAMS,
    )
    return build_node_table(spark, model, "fitted")


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each row's split and the new model's churn probability."""
    work_dir = create_scratch_folder(spark, "training")
    write_csv(Dataset(spark, data_dir).features(), f"{work_dir}/features")
    return training.training_job(
        spark, f"{work_dir}/features", f"{work_dir}/run"
    ).scores


def train_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training pipeline from the raw files and return a summary of the saved model."""
    dataset = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark, "training")
    return chains.train_from_raw(
        spark,
        subscribers_path=dataset.path("subscribers"),
        calls_path=dataset.path("calls"),
        preprocessed_path=f"{work_dir}/preprocessed",
        features_path=f"{work_dir}/features",
        output_path=f"{work_dir}/run",
    )


def prototype_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prototype experiment and return each row's split and churn probability."""
    features = Dataset(spark, data_dir).features()
    return run_experiment(features, create_scratch_folder(spark, "experiment")).scores


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model, and return active subscribers' scores from both copies."""
    work_dir = create_scratch_folder(spark, "handover")
    split_df, model = training.fit_on_holdout(
        Dataset(spark, data_dir).features(), DEFAULT_PARAMS
    )
    save_model(spark, model, f"{work_dir}/model")
    models = {
        "prob_fitted": model,
        "prob_loaded": load_model(spark, f"{work_dir}/model"),
    }
    scored = with_probabilities(split_df.filter("churn = 0"), models)
    scores = materialize(scored.selectExpr("User_id AS user_id", *models))
    write_scores(scores.withColumnRenamed("prob_loaded", "prob"), f"{work_dir}/scores")
    return scores


def explain_fitted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and return the prediction and SHAP values for each validation row."""
    split_df, model = training.fit_on_holdout(
        Dataset(spark, data_dir).features(), DEFAULT_PARAMS
    )
    validation_df = with_probability(split_df.filter(training.IS_VALIDATION), model)
    shap_df = training.explain_rows(validation_df, model)
    return shap_df.select("user_id", "churn", "prob", "base_value", "shap")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and return its validation log loss and ROC AUC per boosting iteration."""
    split_df = three_way_split(Dataset(spark, data_dir).features())
    model = fit(
        prepare_training_examples(split_df.filter(training.IS_TRAIN)), DEFAULT_PARAMS
    )
    return comparison.learning_curve(split_df.filter(training.IS_VALIDATION), model)


def warm_start_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 20 trees to the production model and return each row's probability before and after."""
    dataset = Dataset(spark, data_dir)
    output_path = create_scratch_folder(spark, "model")
    return training.warm_start(
        dataset.features(), output_path, dataset.path("model_nodes"), CURRENT
    )


def tune_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two learning rates and two tree sizes.

    Saves the best model and returns the validation metrics for each combination.
    """
    return selection.tune(
        Dataset(spark, data_dir).features(), create_scratch_folder(spark, "model")
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's out-of-fold churn probability."""
    features = Dataset(spark, data_dir).features()
    return selection.cross_validate(
        features, create_scratch_folder(spark, "fold-metrics")
    )


def train_and_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, record the run, and evaluate the release gate on each workflow's latest model.

    Each result also includes the workflow's run count, the run's AUC, and whether the run is new.
    """
    features_path, history = _prepare_features_and_history(Dataset(spark, data_dir))
    run_id = _new_run_id()
    recorded_runs.train_and_record(spark, features_path, history.path, WORKFLOW, run_id)
    runs = history.table(RUNS)
    predictions = history.table(PREDICTIONS)
    gate_results = materialize(evaluate_release_gate(runs, predictions))
    return (
        with_auc(gate_results, predictions)
        .join(
            runs.groupBy("workflow_id").agg(count("*").alias("n_runs")), "workflow_id"
        )
        .select(
            *gate_results.columns,
            "n_runs",
            "roc_auc",
            (col("run_id") == run_id).alias("is_new"),
        )
    )


def retrain_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record two warm-start runs, each adding 20 trees to the workflow's latest successful model.

    Returns one row per generation with its lineage, and the log loss of the parent and the new
    model over all subscribers.
    """
    dataset = Dataset(spark, data_dir)
    features_path, history = _prepare_features_and_history(dataset)
    model_path = dataset.path("model_nodes")
    artefact_ids = [
        recorded_runs.adopt_model(spark, history.path, WORKFLOW, model_path, CURRENT)
    ]
    run_records = []
    for run_id in (_new_run_id(), _new_run_id()):
        job_args = spark, features_path, history.path, WORKFLOW, run_id
        artefact_ids.append(
            recorded_runs.train_and_record(*job_args, continue_workflow=WORKFLOW)
        )
        run_filter = col("run_id") == run_id
        counts = (
            history.runs_of(WORKFLOW).count(),
            history.table(PREDICTIONS).filter(run_filter).count(),
        )
        run_records.append((history.table(METRICS).filter(run_filter).first(), counts))

    models = {artefact_id: history.model(artefact_id) for artefact_id in artefact_ids}
    metrics_df = comparison.compare_models(
        read_features(spark, features_path), models, log_loss
    )
    losses = dict(metrics_df.select("model_name", "log_loss").collect())
    rows = []
    for generation, (run, counts) in enumerate(run_records, 1):
        child_id = artefact_ids[generation]
        parent_id = run.parent_artefact_id
        lineage = generation, run.run_id, child_id, run.parent_run_id, parent_id
        rows.append(
            (
                *lineage,
                len(models[child_id].trees),
                *counts,
                losses[parent_id],
                losses[child_id],
            )
        )
    return create_small_dataframe(spark, rows, GENERATION_COLUMNS)


def _prepare_features_and_history(dataset: Dataset) -> tuple[str, RunHistory]:
    """Write a feature CSV and return its path with a run history seeded from the dataset's runs."""
    work_dir = create_scratch_folder(dataset.spark, "recorded-training")
    write_csv(dataset.features(), f"{work_dir}/features")
    seed_paths = dataset.path(RUNS), dataset.path(PREDICTIONS)
    return f"{work_dir}/features", recorded_runs.open_history(
        dataset.spark, *seed_paths, f"{work_dir}/history"
    )


def _new_run_id() -> str:
    return f"run-{uuid.uuid4().hex}"
