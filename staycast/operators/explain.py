"""Per-subscriber and global model explanations based on SHAP values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staycast.functions.encoding import feature_name, feature_vector
from staycast.functions.shapley import shapley_values
from staycast.functions.sql import literals, named_columns
from staycast.model import TreeModel
from staycast.operators.features import build_feature_table
from staycast.operators.sampling import sample_preprocessed
from staycast.operators.scoring import scores_by_model
from staycast.sources.files import create_small_dataframe

# SHAP values up to this threshold are floating-point noise and never produce a reason code.
LEAST_REASON = 1e-9

# An estimate is accepted when this many standard errors fit within the tolerance.
_STANDARD_ERRORS = 4


def explain(features: DataFrame, model: TreeModel, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns plus ``features`` and ``shap`` arrays in model feature order.

    ``shap`` is in log-odds. Its sum plus ``model.base_value`` is the row's margin.
    """
    passthrough_cols = [f"{name} AS {name}" for name in keep]
    vectors = features.selectExpr(
        *passthrough_cols, f"{feature_vector(model.features)} AS features"
    )
    return vectors.withColumn("shap", shapley_values(col("features"), model))


def contributions(
    shap_df: DataFrame, model: TreeModel, keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature: ``keep``, ``feature``, ``value`` and ``shap``."""
    return _explode_shap_values(shap_df, model, keep).selectExpr(
        *keep, f"{feature_name('slot', model.features)} AS feature", "value", "shap"
    )


def importance(shap_df: DataFrame, model: TreeModel) -> DataFrame:
    """Rank features by mean absolute SHAP value and report the direction of each effect.

    ``correlation`` is between a feature's value and its SHAP value; null if either is constant.
    If the input is empty, every feature has importance 0.
    """
    both_vary = "min(value) < max(value) AND min(shap) < max(shap)"
    pearson = "try_divide(covar_pop(value, shap), stddev_pop(value) * stddev_pop(shap))"
    feature_indices = shap_df.sparkSession.range(len(model.features), numPartitions=1)
    mean_expr = "coalesce(avg(abs(shap)), 0D)"
    summary = (
        _explode_shap_values(shap_df, model, [])
        .unionByName(
            feature_indices.selectExpr("int(id) AS slot"), allowMissingColumns=True
        )
        .groupBy("slot")
        .agg(
            *named_columns(
                mean_abs_shap=mean_expr, r=f"if({both_vary}, {pearson}, NULL)"
            )
        )
    )
    # Only one row per feature remains, so it is safe to rank by sorting a collected array.
    ranking = "sort_array(collect_list(struct(-mean_abs_shap, slot, mean_abs_shap, r)))"
    return (
        summary.agg(expr(f"{ranking} AS ranking"))
        .selectExpr("posexplode(ranking) AS (at, entry)")
        .selectExpr(
            f"{feature_name('entry.slot', model.features)} AS feature",
            "entry.mean_abs_shap",
            "nanvl(entry.r / greatest(abs(entry.r), 1D), NULL) AS correlation",
            "at + 1 AS position",
        )
    )


def top_feature_points(
    shap_df: DataFrame, model: TreeModel, size: int = 10
) -> DataFrame:
    """Return each row's feature value and SHAP value for the ``size`` most important features.

    ``shap_df`` is read twice, so it should be materialized.
    """
    top_features = [
        (
            row.feature,
            row.position,
            row.mean_abs_shap,
            model.features.index(row.feature),
        )
        for row in importance(shap_df, model).filter(col("position") <= size).collect()
    ]
    array_expr = f"array({', '.join(f'struct({literals(feature)})' for feature in top_features)})"
    array_type = "array<struct<feature: string, position: int, mean_abs_shap: double, slot: int>>"
    return shap_df.selectExpr(
        "*", f"inline(CAST({array_expr} AS {array_type}))"
    ).selectExpr(
        "user_id",
        "feature",
        "position",
        "mean_abs_shap",
        "features[slot] AS value",
        "shap[slot] AS shap",
    )


def reason_codes(shap_df: DataFrame, model: TreeModel, size: int = 3) -> DataFrame:
    """Return each row's top ``size`` risk-increasing features. A row may have fewer, or none."""
    feature_indices = [model.features.index(name) for name in model.used_features] or [
        0
    ]
    shap_structs = ", ".join(
        f"struct(-shap[{i}] AS descending, {i} AS slot)" for i in feature_indices
    )
    top_reasons = f"slice(sort_array(array({shap_structs})), 1, {size})"
    return (
        shap_df.selectExpr("*", f"posexplode({top_reasons}) AS (at, reason)")
        .selectExpr(
            "user_id",
            "prob",
            "at + 1 AS position",
            f"{feature_name('reason.slot', model.features)} AS feature",
            "features[reason.slot] AS value",
            "-reason.descending AS shap",
        )
        .filter(col("shap") > LEAST_REASON)
    )


def base_values(features: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Return each model's mean training margin, and mean margin and probability on ``features``."""
    means = (
        scores_by_model(features, models, [])
        .groupBy("model_name")
        .agg(
            *named_columns(
                n_rows="count(*)", mean_margin="avg(margin)", mean_prob="avg(prob)"
            )
        )
    )
    baselines = create_small_dataframe(
        features.sparkSession,
        ((name, model.base_value) for name, model in models.items()),
        {"model_name": "string", "base_value": "double"},
    )
    return baselines.join(means, "model_name", "left").fillna(0, ["n_rows"])


def estimate_importance(
    subscribers: DataFrame,
    calls: DataFrame,
    model: TreeModel,
    tolerance: float = 0.05,
    first_sample: int = 20_000,
) -> DataFrame:
    """Estimate mean absolute SHAP values from a sample, with ``tolerance`` relative to the largest.

    The sample grows until its standard errors meet the tolerance or it includes every row.
    """
    n_rows, size = subscribers.count(), first_sample
    while True:
        sample = build_feature_table(sample_preprocessed(subscribers, calls, size))
        estimates = (
            _explode_shap_values(explain(sample, model, []), model, [])
            .groupBy("slot")
            .agg(
                *named_columns(
                    mean="avg(abs(shap))",
                    error="stddev_pop(abs(shap)) / sqrt(count(*))",
                )
            )
            .collect()
        )
        if size >= n_rows:
            break
        allowed_error = tolerance * max(row.mean for row in estimates)
        if _STANDARD_ERRORS * max(row.error for row in estimates) <= allowed_error:
            break
        size *= 4
    means = {row.slot: row.mean for row in estimates}
    return create_small_dataframe(
        subscribers.sparkSession,
        ((name, n_rows, means.get(i, 0.0)) for i, name in enumerate(model.features)),
        {"feature": "string", "n_rows": "bigint", "mean_abs_shap": "double"},
    )


def _explode_shap_values(
    shap_df: DataFrame, model: TreeModel, keep: Sequence[str]
) -> DataFrame:
    # Exploding ``shap`` itself would make Spark infer a filter on its size and run the UDF twice.
    index_expr = f"explode(sequence(0, {len(model.features) - 1})) AS slot"
    return shap_df.selectExpr("*", index_expr).selectExpr(
        *keep, "slot", "features[slot] AS value", "shap[slot] AS shap"
    )
