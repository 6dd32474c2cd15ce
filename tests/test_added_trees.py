"""Tests that extending a model adds Newton-step trees without a separate MLlib fit per tree."""

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import DecisionTreeRegressor

from staycast.model import Leaf, Split, TreeModel
from staycast.operators import boosting
from tests import brute_force
from tests.helpers import outage
from tests.random_features import random_features


def test_added_trees_match_mllib_weighted_regression_trees(spark, monkeypatch):
    feature_table = random_features(3_000)
    params = boosting.BoostingParams(lr=0.5, n_estimators=3)
    base_model = TreeModel(
        {0: Split("Day_Mins", 120.0, Leaf(-2.1, 60), Leaf(0.3, 40), 100)}
    )
    with monkeypatch.context() as patch:
        patch.setattr(DecisionTreeRegressor, "fit", outage)
        model = boosting.extend(
            spark.createDataFrame(feature_table), base_model, params
        )

    regressor = DecisionTreeRegressor(
        labelCol="target", weightCol="curvature", maxDepth=4, minInstancesPerNode=20
    )
    margin = np.where(feature_table["Day_Mins"].to_numpy() <= 120, -2.1, 0.3)
    for _ in range(params.n_estimators):
        prob = 1 / (1 + np.exp(-margin))
        hessian = np.maximum(prob * (1 - prob), params.lr / 4)
        step_table = feature_table.append_column("curvature", pa.array(hessian))
        step_table = step_table.append_column(
            "target", pa.array((feature_table["Churn"].to_numpy() - prob) / hessian)
        )
        keep_cols = ["User_id", "target", "curvature"]
        train_df = boosting.prepare_training_examples(
            spark.createDataFrame(step_table), keep_cols
        )
        predictions_df = (
            regressor.fit(train_df).transform(train_df).select("User_id", "prediction")
        )
        margin += params.lr * np.array(sorted(predictions_df.collect()))[:, 1]
    probs = [brute_force.probability(model, row) for row in feature_table.to_pylist()]
    np.testing.assert_allclose(probs, 1 / (1 + np.exp(-margin)), rtol=0, atol=1e-12)
