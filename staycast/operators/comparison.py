"""Evaluate models on labelled feature rows, both overall and after each boosting iteration."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from staycast.functions.sql import literal, literals
from staycast.functions.trees import sigmoid
from staycast.model import TreeModel
from staycast.operators.curves import quality
from staycast.operators.scoring import margins_by_model, scores_by_model
from staycast.sources.scratch import materialize

# Takes predictions (``label`` and ``prob``) and grouping columns, and returns a metrics DataFrame.
Metric = Callable[[DataFrame, Sequence[str]], DataFrame]


def compare_models(
    features: DataFrame, models: Mapping[str, TreeModel], metric: Metric = quality
) -> DataFrame:
    """Compute ``metric`` per ``model_name``, scoring with all models in a single pass."""
    scored = scores_by_model(features, models, ["churn"])
    predictions = materialize(scored.selectExpr("model_name", "churn AS label", "prob"))
    return metric(predictions, ["model_name"])


def staged_metrics(
    features: DataFrame, models: Mapping[str, TreeModel], metric: Metric = quality
) -> DataFrame:
    """Compute ``metric`` per ``model_name`` and ``iteration``, using trees up to that iteration.

    Each tree is evaluated once per row; the per-iteration margins are cumulative sums.
    """
    # Exploding multiplies the row count by the number of trees, so encode both keys as one integer.
    names, iterations = zip(
        *((name, i) for name, model in models.items() for i in model.trees)
    )
    stage_offsets = ", ".join(
        f"{literal(name)}, {names.index(name)}" for name in models
    )
    staged_margins = margins_by_model(
        features, models, ["churn"], staged=True
    ).selectExpr(
        "churn AS label",
        f"map({stage_offsets})[model_name] AS first_stage",
        "margin AS margins",
    )
    predictions = (
        materialize(staged_margins)
        .selectExpr("label", "first_stage", "posexplode(margins) AS (step, margin)")
        .selectExpr(
            "label", "first_stage + step AS stage", f"{sigmoid('margin')} AS prob"
        )
    )
    return metric(predictions, ["stage"]).selectExpr(
        f"array({literals(names)})[stage] AS model_name",
        f"array({literals(iterations)})[stage] AS iteration",
        "* EXCEPT (stage)",
    )


def learning_curve(validation: DataFrame, model: TreeModel) -> DataFrame:
    """Compute validation log loss and ROC AUC after each boosting iteration."""
    return staged_metrics(validation, {"fitted": model}).selectExpr(
        "iteration", "n_rows AS n_validation", "log_loss", "roc_auc"
    )
