"""Compare histogram-based trees with MLlib trees trained on the same data."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from staycast.operators import boosting, histogram_trees
from staycast.operators.boosting import BoostingParams
from tests import brute_force
from tests.helpers import outage
from tests.random_features import random_features


@pytest.mark.parametrize(("lr", "num_leaves"), [(0.05, 10), (0.1, 4)])
def test_histogram_fit_matches_mllib(spark, monkeypatch, configure, lr, num_leaves):
    feature_table = random_features(6_000)
    params = BoostingParams(lr, num_leaves, 12)
    train_df = boosting.prepare_training_examples(spark.createDataFrame(feature_table))
    mllib_model = boosting.fit(train_df, params)

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(boosting, "_MOST_ROWS_FOR_MLLIB", 1_000)
    monkeypatch.setattr(histogram_trees, "_NODES_PER_PASS", 3)
    monkeypatch.setattr(GBTClassifier, "fit", outage)
    model = boosting.fit(train_df, params)
    assert [tree.cover for tree in model.trees.values()] == [6_000] * 12
    assert model.params == mllib_model.params
    assert model.base_value == pytest.approx(mllib_model.base_value, abs=1e-12)
    probs = (
        [brute_force.probability(m, r) for r in feature_table.to_pylist()]
        for m in (model, mllib_model)
    )
    np.testing.assert_allclose(*probs, rtol=0, atol=1e-12)


def test_histogram_fit_accepts_single_class_and_rejects_invalid_values(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "_MOST_ROWS_FOR_MLLIB", 10)
    features_df = spark.createDataFrame(random_features(100))

    def fit_with_override(column: str, sql_expr: str):
        modified_df = features_df.selectExpr(
            f"* EXCEPT ({column})", f"{sql_expr} AS {column}"
        )
        return boosting.fit(
            boosting.prepare_training_examples(modified_df),
            BoostingParams(n_estimators=2),
        )

    no_churn_model = fit_with_override("Churn", "0")
    assert no_churn_model.n_nodes == 2 and no_churn_model.base_value < -2
    for invalid_override in (("Churn", "2"), ("Day_Mins", "double('nan')")):
        with pytest.raises(Exception, match="finite features"):
            fit_with_override(*invalid_override)
