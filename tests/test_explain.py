import math
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from staycast.model import Leaf, Split, TreeModel
from staycast.operators import explain
from staycast.operators.sampling import sample_preprocessed
from staycast.operators.scoring import with_margin
from staycast.queries import explanation
from staycast.schema import FEATURES
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_rows, table


@pytest.fixture(scope="module")
def values(awkward) -> pd.DataFrame:
    return awkward.features().toPandas()


@pytest.fixture(scope="module")
def truth(awkward, values) -> pd.DataFrame:
    model = awkward.model()
    return pd.DataFrame(
        brute_force.shapley_values(model, row) for row in values.to_dict("records")
    )


def rank_features(shap_values: pd.DataFrame) -> pd.Series:
    return shap_values.abs().mean().sort_values(ascending=False, kind="stable")


def test_shap_values_match_hand_computed_example(spark):
    tree = Split(
        "a", 0.5, Leaf(-1.0, 80), Split("b", 0.5, Leaf(0.0, 15), Leaf(4.0, 5), 20), 100
    )
    model = TreeModel({0: tree}, ("a", "b"))
    df = table(spark, "a int, b int", [(0, 0), (0, 1), (1, 0), (1, 1)])
    assert model.base_value == pytest.approx(-0.6)
    assert_rows_equal(
        explain.explain(df, model, ["a", "b"]).drop("features"),
        [
            (0, 0, [-0.3, -0.1]),
            (0, 1, [-0.7, 0.3]),
            (1, 0, [1.2, -0.6]),
            (1, 1, [2.8, 1.8]),
        ],
    )


def test_shap_additivity_holds_for_deep_tree_and_missing_values(spark):
    tree = Leaf(1.0, 1)
    for level in range(70):
        tree = Split(
            "ab"[level % 2], float(level), tree, Leaf(level / 9, 2), tree.cover + 2
        )
    model = TreeModel({0: tree}, ("a", "b"))
    inputs = [None, math.nan, math.inf, -math.inf, 0.0, 3.0, 33.5, 69.0]
    df = table(spark, "a double, b double", [(a, b) for a in inputs for b in inputs])
    for margin, _, shap in collect_rows(
        explain.explain(with_margin(df, model), model, ["margin"])
    ):
        assert model.base_value + sum(shap) == pytest.approx(margin, abs=1e-9)


def test_shap_values_match_brute_force(awkward, values, truth):
    expected = [
        (user_id, feature, float(value), shap)
        for feature in FEATURES
        for user_id, value, shap in zip(
            values["User_id"], values[feature], truth[feature]
        )
    ]
    result = collect_rows(explanation.shap_values(awkward.spark, awkward.folder))
    assert_rows_equal(result, expected)
    assert {shap for _, feature, _, shap in result if feature == "Night_Mins"} == {0.0}


def test_shap_values_are_exact_for_current_model(small):
    model = small.model()
    rows = collect_rows(
        explain.explain(with_margin(small.features(), model), model, ["margin"])
    )
    assert [model.base_value + sum(row[2]) for row in rows] == pytest.approx(
        [r[0] for r in rows]
    )
    for _, features, shap in rows[:5]:
        expected = brute_force.shapley_values(model, dict(zip(FEATURES, features)))
        assert shap == pytest.approx(list(expected.values()), abs=1e-12)


def test_shap_values_are_independent_of_arrow_batch_size(small, configure):
    model = small.model("candidate")
    features_df = small.features()
    expected = sorted(collect_rows(explain.explain(features_df, model, [])))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    assert sorted(collect_rows(explain.explain(features_df, model, []))) == expected


def test_global_importance(awkward, values, truth):
    def compute_correlation(feature):
        if truth[feature].nunique() == 1 or values[feature].nunique() == 1:
            return None
        return np.corrcoef(values[feature], truth[feature])[0, 1]

    expected = [
        (feature, importance, compute_correlation(feature), rank)
        for rank, (feature, importance) in enumerate(rank_features(truth).items(), 1)
    ]
    assert_rows_equal(
        explanation.global_importance(awkward.spark, awkward.folder), expected
    )


def test_top_features(awkward, values, truth):
    expected = [
        (user_id, feature, rank, importance, float(value), shap)
        for rank, (feature, importance) in enumerate(
            rank_features(truth).head(10).items(), 1
        )
        for user_id, value, shap in zip(
            values["User_id"], values[feature], truth[feature]
        )
    ]
    assert_rows_equal(explanation.top_features(awkward.spark, awkward.folder), expected)


def test_reason_codes(awkward, values, truth):
    model, expected = awkward.model(), []
    for row, (_, shap) in zip(values.to_dict("records"), truth.iterrows()):
        if row["Churn"] == 1:
            continue
        reasons = shap[shap > 1e-9].sort_values(ascending=False, kind="stable").head(3)
        prob = brute_force.probability(model, row)
        for rank, (feature, contribution) in enumerate(reasons.items(), 1):
            expected.append(
                (row["User_id"], prob, rank, feature, float(row[feature]), contribution)
            )
    assert_rows_equal(explanation.reason_codes(awkward.spark, awkward.folder), expected)


def test_estimated_importance_is_exact_for_small_table(awkward, truth):
    expected = [
        (feature, len(truth), importance)
        for feature, importance in rank_features(truth).items()
    ]
    assert_rows_equal(
        explanation.approx_global_importance(awkward.spark, awkward.folder), expected
    )


def test_sample_size_grows_until_error_is_within_tolerance(medium):
    exact_df = explanation.global_importance(medium.spark, medium.folder)
    importances = dict(collect_rows(exact_df.select("feature", "mean_abs_shap")))
    estimates_df = explain.estimate_importance(
        medium.table("subscribers"),
        medium.table("calls"),
        medium.model(),
        0.25,
        first_sample=100,
    )
    errors = [
        abs(estimate - importances[feature])
        for feature, _, estimate in collect_rows(estimates_df)
    ]
    assert 1e-6 < max(errors) <= 0.25 * max(importances.values())


def test_sampled_importance_is_within_five_percent(medium, monkeypatch):
    exact_df = explanation.global_importance(medium.spark, medium.folder)
    importances = dict(collect_rows(exact_df.select("feature", "mean_abs_shap")))
    replicated_df = (
        medium.table("subscribers")
        .selectExpr("*", "explode(sequence(1, 40)) AS n")
        .drop("n")
    )
    monkeypatch.setattr(
        explain, "sample_preprocessed", sample_spy := Mock(wraps=sample_preprocessed)
    )
    estimates_df = explain.estimate_importance(
        replicated_df, medium.table("calls"), medium.model(), first_sample=1_000
    )
    errors = [
        abs(estimate - importances[feature])
        for feature, _, estimate in collect_rows(estimates_df)
    ]
    assert sample_spy.call_args.args[2] < replicated_df.count() / 5
    assert 1e-6 < max(errors) <= 0.05 * max(importances.values())


def test_global_importance_ranks_all_features_for_empty_input(empty):
    expected = [(feature, 0.0, None, rank) for rank, feature in enumerate(FEATURES, 1)]
    assert_rows_equal(
        explanation.global_importance(empty.spark, empty.folder), expected
    )
