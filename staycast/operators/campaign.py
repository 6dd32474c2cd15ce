"""Retention campaign reports built from the churn scores of active subscribers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from staycast.functions.encoding import REPORTED_STATE
from staycast.functions.rates import is_predicted_churn
from staycast.functions.sql import named_columns


def top_risk_by_state(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` users per state, ranked by each user's highest churn probability.

    Spark applies the rank limit in each task before the shuffle, so even the largest state shuffles
    only ``top_n`` rows per task.
    """
    risk_window = Window.partitionBy("state").orderBy(desc("prob"), "user_id")
    return (
        scored.groupBy(expr(f"{REPORTED_STATE} AS state"), "user_id")
        .agg(F.max("prob").alias("prob"))
        .select(
            "state", row_number().over(risk_window).alias("position"), "user_id", "prob"
        )
        .filter(col("position") <= top_n)
    )


def expected_churn_by_state(scored: DataFrame) -> DataFrame:
    """Sum churn probabilities and count active and flagged rows per state, plus an ``all`` row."""
    totals = {
        "n_active": "count(*)",
        "n_flagged": f"count_if({is_predicted_churn()})",
        "expected_leavers": "sum(prob)",
    }
    return (
        scored.groupBy(expr(f"{REPORTED_STATE} AS state"))
        .agg(*named_columns(**totals))
        .withColumn("state", expr("explode(array(state, 'all'))"))
        .groupBy("state")
        .agg(*(F.sum(name).alias(name) for name in totals))
    )
