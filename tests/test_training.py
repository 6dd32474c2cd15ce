"""Tests for the holdout performance and output invariants of fitted models."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from staycast.concurrency import run_in_parallel
from staycast.operators import boosting
from staycast.operators.boosting import BoostingParams
from staycast.plans import experiment, selection, training
from staycast.plans.baseline import load_baseline
from staycast.plans.preparation import read_features
from staycast.queries import training as queries
from staycast.queries.dataset import Dataset
from staycast.schema import FEATURES
from staycast.sources.editions import resolve_path
from staycast.sources.files import write_csv
from staycast.sources.models import load_model, models_from_nodes, save_model
from tests import awkward_data, brute_force
from tests.helpers import assert_rows_equal, outage, collect_rows

FAST_PARAMS = BoostingParams(n_estimators=3)
METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc", "average_precision"]


def auc(pdf, prob_col: str = "prob") -> float:
    return brute_force.roc_auc(pdf["churn"], pdf[prob_col])


def loss(pdf, prob_col: str = "prob") -> float:
    return brute_force.log_loss(pdf["churn"], pdf[prob_col])


def compute_expected_metrics(pdf) -> list[float]:
    y_true = pdf["churn"] == 1
    y_pred = pdf["prob"] > 0.5
    precision = y_true[y_pred].mean()
    recall = y_pred[y_true].mean()
    f1 = 2 * precision * recall / (precision + recall)
    average_precision = brute_force.average_precision(pdf["churn"], pdf["prob"])
    return [
        (y_true == y_pred).mean(),
        precision,
        recall,
        f1,
        auc(pdf),
        average_precision,
    ]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> Dataset:
    """Build the edge-case dataset with enough extra subscribers to learn a synthetic churn rule."""
    data_dir = tmp_path_factory.mktemp("planted")
    awkward_data.write_tables(
        data_dir, awkward_data.inject_churn_rule(awkward_data.build_tables())
    )
    return Dataset(spark, str(data_dir))


@pytest.fixture(scope="module", params=["planted", "medium"])
def data(request) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def yardstick(data):
    """Return each subscriber's features, label and churn probability from the production model."""
    pdf = data.features(["churn", "user_id"]).toPandas()
    model = data.model()
    return pdf.assign(
        prob=[brute_force.probability(model, r) for r in pdf.to_dict("records")]
    )


@pytest.fixture(scope="module")
def full_size(data):
    """Run all training queries in parallel with 100 trees each and return the results by name."""
    names = [
        "tune_parameters",
        "cross_validate",
        "train_classifier",
        "training_job",
        "train_from_raw",
        "prototype_experiment",
        "model_roundtrip",
        "explain_fitted_model",
        "learning_curve",
        "warm_start_training",
    ]
    jobs = (
        lambda name=name: getattr(queries, name)(data.spark, data.folder)
        for name in names
    )
    return dict(zip(names, run_in_parallel(data.spark, jobs)))


def test_classifier_respects_tree_constraints(full_size, yardstick):
    nodes_df = full_size["train_classifier"]
    assert_rows_equal(
        nodes_df.selectExpr("max(node_depth)", "min(cover) >= 20"), [(4, True)]
    )
    (model,) = models_from_nodes(nodes_df).values()
    probs = np.array(
        [brute_force.probability(model, row) for row in yardstick.to_dict("records")]
    )
    assert len(model.trees) == 100
    assert model.base_value == pytest.approx(np.log(probs / (1 - probs)).mean())


@pytest.mark.parametrize(
    ("name", "sizes"),
    [
        ("training_job", lambda n: {"validation": -(-n // 5), "train": n + (-n // 5)}),
        (
            "prototype_experiment",
            lambda n: {
                "train": int(0.7 * n),
                "validation": int(0.9 * n) - int(0.7 * n),
                "test": n - int(0.9 * n),
            },
        ),
    ],
)
def test_holdout_metrics_are_comparable_to_production_model(
    full_size, yardstick, name, sizes
):
    pdf = full_size[name].toPandas()
    assert sorted(pdf["user_id"]) == sorted(yardstick["user_id"])
    assert pdf["split"].value_counts().to_dict() == sizes(len(pdf))
    holdout = pdf[pdf["split"] != "train"]
    reference = yardstick[yardstick["user_id"].isin(holdout["user_id"])]
    assert (
        auc(holdout) > auc(reference) - 0.08 and loss(holdout) < loss(reference) + 0.1
    )


def test_train_from_raw_returns_model_summary(full_size, yardstick):
    (summary,) = full_size["train_from_raw"].collect()
    n_holdout = -(-len(yardstick) // 5)
    assert summary[:4] == (len(yardstick) - n_holdout, n_holdout, 66, 100)
    assert summary.roc_auc > auc(yardstick) - 0.1


def test_model_round_trip_preserves_scores(full_size, yardstick):
    pdf = full_size["model_roundtrip"].toPandas()
    assert sorted(pdf["user_id"]) == sorted(
        yardstick["user_id"][yardstick["churn"] == 0]
    )
    assert (pdf["prob_fitted"] == pdf["prob_loaded"]).all() and pdf[
        "prob_loaded"
    ].nunique() > 1
    assert pdf["prob_loaded"].mean() < yardstick["churn"].mean()


def test_shap_values_and_base_value_sum_to_log_odds(full_size, yardstick):
    pdf = full_size["explain_fitted_model"].toPandas()
    assert len(pdf) == -(-len(yardstick) // 5) and set(pdf["shap"].map(len)) == {66}
    margins = pdf["base_value"] + pdf["shap"].map(sum)
    np.testing.assert_allclose(
        margins, np.log(pdf["prob"] / (1 - pdf["prob"])), atol=1e-9
    )


def test_learning_curve_loss_decreases(full_size, yardstick):
    curve = sorted(full_size["learning_curve"].collect())
    assert [point.iteration for point in curve] == list(range(100))
    assert (
        curve[-1].log_loss < curve[0].log_loss
        and curve[-1].roc_auc > auc(yardstick) - 0.1
    )


def test_warm_start_improves_on_previous_model(full_size, yardstick):
    pdf = full_size["warm_start_training"].toPandas()
    assert sorted(pdf["prob_before"]) == pytest.approx(sorted(yardstick["prob"]))
    train = pdf[pdf["split"] == "train"]
    validation = pdf[pdf["split"] == "validation"]
    assert loss(train, "prob_after") < loss(train, "prob_before")
    assert loss(validation, "prob_after") < loss(validation, "prob_before") + 0.03


def test_tuning_selects_trial_with_lowest_loss(full_size, yardstick):
    trials = full_size["tune_parameters"].collect()
    assert sorted(trial[:2] for trial in trials) == [
        (0.05, 4),
        (0.05, 10),
        (0.1, 4),
        (0.1, 10),
    ]
    (best,) = (trial for trial in trials if trial.best)
    assert (
        best.log_loss == min(t.log_loss for t in trials)
        and best.roc_auc > auc(yardstick) - 0.1
    )


def test_cross_validation_scores_all_subscribers_out_of_fold(full_size, yardstick):
    pdf = full_size["cross_validate"].toPandas()
    assert sorted(pdf["user_id"]) == sorted(yardstick["user_id"])
    assert set(pdf.groupby("user_id")["fold"].nunique()) == {1}
    assert pdf["fold"].value_counts(normalize=True).between(0.28, 0.39).all()
    assert auc(pdf) > auc(yardstick) - 0.05


def test_converted_model_matches_mllib_predictions(awkward, monkeypatch):
    mllib_models, original_fit = [], GBTClassifier.fit

    def fit_and_capture(estimator, df):
        mllib_models.append(original_fit(estimator, df))
        return mllib_models[-1]

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_capture)
    examples = boosting.prepare_training_examples(awkward.features())
    model = boosting.fit(examples, FAST_PARAMS)
    for row in mllib_models[0].transform(examples).collect():
        prob = brute_force.probability(
            model, dict(zip(FEATURES, row.features.toArray()))
        )
        assert prob == pytest.approx(row.probability[1], abs=1e-12)


def test_training_accepts_single_class_and_rejects_empty_input(awkward):
    negative_examples = boosting.prepare_training_examples(
        awkward.features(active_only=True)
    )
    assert boosting.fit(negative_examples, FAST_PARAMS).base_value < 0
    with pytest.raises(ValueError, match="no training rows"):
        boosting.prepare_training_examples(awkward.features().limit(0))


def test_training_job_artifacts_match_returned_result(spark, medium, tmp_path):
    write_csv(medium.features(), f"{tmp_path}/features")
    result = training.training_job(
        spark, f"{tmp_path}/features", f"{tmp_path}/run", FAST_PARAMS
    )
    validation_df = result.scores.where("split = 'validation'")

    def read_artifact(name: str):
        return spark.read.parquet(resolve_path(spark, f"{tmp_path}/run/{name}"))

    assert load_model(spark, f"{tmp_path}/run/model") == result.model
    assert result.model.trees[0].cover == result.scores.count() - validation_df.count()
    assert_rows_equal(
        read_artifact("validation").drop("split"), validation_df.drop("split")
    )
    assert_rows_equal(
        read_artifact("metrics").select(METRIC_NAMES),
        [compute_expected_metrics(validation_df.toPandas())],
    )
    contributions_df = read_artifact("contributions").select("user_id", "churn", "prob")
    assert_rows_equal(contributions_df, validation_df.drop("split"))
    assert read_artifact("importance").count() == 66
    totals_df = (
        read_artifact("baseline").groupBy("feature").sum("n_rows").drop("feature")
    )
    assert collect_rows(totals_df) == [(result.scores.count(),)] * 67


def test_failed_retraining_preserves_previous_artifacts(
    spark, awkward, tmp_path, monkeypatch
):
    def load_artifacts() -> tuple:
        metrics = collect_rows(
            spark.read.parquet(resolve_path(spark, f"{run_dir}/metrics"))
        )
        return (
            load_model(spark, f"{run_dir}/model"),
            load_baseline(spark, f"{run_dir}/baseline"),
            metrics,
        )

    run_dir = f"{tmp_path}/run"
    write_csv(awkward.features().limit(100), f"{tmp_path}/few")
    write_csv(awkward.features(), f"{tmp_path}/all")
    training.training_job(spark, f"{tmp_path}/few", run_dir, FAST_PARAMS)
    initial_artifacts = load_artifacts()
    for step in ("write_explanations", "write_model"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(training, step, outage)
            training.training_job(spark, f"{tmp_path}/all", run_dir, FAST_PARAMS)
        assert load_artifacts() == initial_artifacts
    training.training_job(spark, f"{tmp_path}/all", run_dir, FAST_PARAMS)
    assert all(
        after != before for after, before in zip(load_artifacts(), initial_artifacts)
    )


def test_model_exceeding_node_limit_is_rejected_before_fitting(awkward):
    with pytest.raises(ValueError, match="tree nodes"):
        BoostingParams(num_leaves=1_024, n_estimators=200)
    with pytest.raises(ValueError, match="tree nodes"):
        boosting.extend(
            awkward.features(), awkward.model(), BoostingParams(n_estimators=8_064)
        )


def test_experiment_reports_match_test_split(spark, medium, tmp_path):
    result = experiment.run_experiment(medium.features(), str(tmp_path), FAST_PARAMS)
    test_pdf = result.scores.where("split = 'test'").toPandas()

    def read_artifact(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert load_model(spark, f"{tmp_path}/model") == result.model
    test_users_df = read_features(spark, f"{tmp_path}/test_rows").select("user_id")
    assert_rows_equal(test_users_df, zip(test_pdf["user_id"]))
    assert_rows_equal(read_artifact("contributions").select("user_id"), test_users_df)
    run_df = read_artifact("run").select(
        "lr", "num_leaves", "n_estimators", "n_features", *METRIC_NAMES
    )
    assert_rows_equal(run_df, [(0.05, 10, 3, 66, *compute_expected_metrics(test_pdf))])
    for _, actual, predicted, n_rows in collect_rows(read_artifact("confusion_matrix")):
        assert (
            n_rows
            == (
                (test_pdf["churn"] == actual) & ((test_pdf["prob"] > 0.5) == predicted)
            ).sum()
        )
    n_points = test_pdf["prob"].nunique() + 1
    expected_counts = dict(
        learning_curve=3, classification_report=5, roc_curve=n_points, pr_curve=n_points
    )
    assert {
        name: read_artifact(name).count() for name in expected_counts
    } == expected_counts


def test_warm_start_preserves_previous_model_and_trees(spark, awkward, tmp_path):
    previous_model = awkward.model("candidate")
    old_path = f"{tmp_path}/old"
    new_path = f"{tmp_path}/new"
    save_model(spark, previous_model, old_path)
    with pytest.raises(ValueError, match="must not replace"):
        training.warm_start(awkward.features(), f"file:{old_path}/", old_path)
    training.warm_start(awkward.features(), new_path, old_path, added_trees=3)
    extended_model = load_model(spark, new_path)
    assert load_model(spark, old_path) == previous_model
    assert list(extended_model.trees) == [0, 1, 4, 5, 6, 7]
    assert previous_model.trees.items() <= extended_model.trees.items()


def test_warm_start_without_previous_model_trains_from_scratch(
    spark, awkward, tmp_path
):
    pdf = training.warm_start(
        awkward.features(), str(tmp_path), params=FAST_PARAMS
    ).toPandas()
    assert pdf["prob_before"].isna().all() and pdf["prob_after"].between(0, 1).all()
    assert len(load_model(spark, str(tmp_path)).trees) == 3


def test_tuning_saves_best_model_and_prefers_simpler_on_ties(spark, awkward, tmp_path):
    # All trials tie: a single tree ignores the learning rate, and single-class data has no splits.
    active_df = awkward.features(active_only=True)
    single_tree_params = replace(FAST_PARAMS, n_estimators=1)
    trials_df = selection.tune(
        active_df, str(tmp_path), (0.3, 0.2), (8, 2), single_tree_params
    )
    assert_rows_equal(trials_df.where("best").select("lr", "num_leaves"), [(0.2, 2)])
    assert {"lr": 0.2, "num_leaves": 2}.items() <= load_model(
        spark, str(tmp_path)
    ).params.items()


def test_cross_validation_stores_per_fold_metrics(spark, awkward, tmp_path):
    pdf = selection.cross_validate(
        awkward.features(), str(tmp_path), 2, FAST_PARAMS
    ).toPandas()
    metrics_df = spark.read.parquet(str(tmp_path)).select("fold", "n_rows", "roc_auc")
    assert_rows_equal(
        metrics_df,
        [(fold, len(group), auc(group)) for fold, group in pdf.groupby("fold")],
    )
