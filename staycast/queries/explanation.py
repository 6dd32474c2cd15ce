"""Explain the production model's predictions for the current subscribers."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import explain
from staycast.operators.scoring import with_probability
from staycast.queries import definitions as sql
from staycast.queries.dataset import Dataset
from staycast.sources.scratch import materialize


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values per subscriber and feature, in log-odds of churn."""
    dataset = Dataset(spark, data_dir)
    model, id_columns = dataset.model(), ["user_id"]
    return explain.contributions(
        explain.explain(dataset.features(), model, id_columns), model, id_columns
    )


def base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's mean output on its training data and on current subscribers."""
    dataset = Dataset(spark, data_dir)
    return explain.base_values(dataset.features(), dataset.models())


BASE_VALUE_SQL = f"""
WITH RECURSIVE {sql.SCORED_SUBSCRIBERS_CTES},
tree_means AS (
    SELECT model_name, sum(leaf_value * cover) / sum(cover) AS mean
    FROM model_nodes WHERE is_leaf GROUP BY model_name, tree_index)
SELECT model_name, base_value, count(prob) AS n_rows, avg(margin) AS mean_margin,
    avg(prob) AS mean_prob
FROM (SELECT model_name, sum(mean) AS base_value FROM tree_means GROUP BY model_name)
    LEFT JOIN preprocessed_scores USING (model_name)
GROUP BY ALL"""


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value and report the direction of each effect."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    return explain.importance(explain.explain(dataset.features(), model, []), model)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's feature and SHAP values for the ten most important features."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    shap_df = materialize(explain.explain(dataset.features(), model, ["user_id"]))
    return explain.top_feature_points(shap_df, model)


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each active subscriber's churn risk."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    scored_df = with_probability(dataset.features(active_only=True), model)
    return explain.reason_codes(
        explain.explain(scored_df, model, ["user_id", "prob"]), model
    )


def approx_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importance from a sample sized adaptively using its standard errors."""
    dataset = Dataset(spark, data_dir)
    return explain.estimate_importance(
        dataset.table("subscribers"), dataset.table("calls"), dataset.model()
    )
