"""Apply tree models to batch or streaming DataFrames with one column per feature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycast.functions.sql import literal, quote
from staycast.functions.trees import predict_margin, sigmoid
from staycast.model import TreeModel


def with_margin(features_df: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``margin``, the model's log-odds of churn."""
    return features_df.withColumn("margin", predict_margin(model))


def with_probability(
    features_df: DataFrame, model: TreeModel, output_col: str = "prob"
) -> DataFrame:
    """Add the model's predicted churn probability as ``output_col``."""
    return with_probabilities(features_df, {output_col: model})


def with_probabilities(
    features_df: DataFrame, models: Mapping[str, TreeModel]
) -> DataFrame:
    """Add one probability column per model, named by its key, in a single pass."""
    margins_df = features_df.withColumns(
        {column: predict_margin(model) for column, model in models.items()}
    )
    return margins_df.withColumns(
        {column: expr(sigmoid(quote(column))) for column in models}
    )


def margins_by_model(
    features_df: DataFrame,
    models: Mapping[str, TreeModel],
    passthrough_cols: Sequence[str],
    staged: bool = False,
) -> DataFrame:
    """Return one row per input row and model: ``passthrough_cols``, ``model_name`` and ``margin``.

    If ``staged``, ``margin`` is an array of the cumulative margins after each tree.
    """
    margin_cols = {
        f"_margin{i}": predict_margin(model, staged)
        for i, model in enumerate(models.values())
    }
    stack_args = ", ".join(
        f"{literal(name)}, {column}" for name, column in zip(models, margin_cols)
    )
    stack_expr = f"stack({len(models)}, {stack_args}) AS (model_name, margin)"
    return features_df.withColumns(margin_cols).selectExpr(
        *passthrough_cols, stack_expr
    )


def scores_by_model(
    features_df: DataFrame,
    models: Mapping[str, TreeModel],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return the output of ``margins_by_model`` with an added probability column ``prob``."""
    return margins_by_model(features_df, models, passthrough_cols).selectExpr(
        "*", f"{sigmoid('margin')} AS prob"
    )
