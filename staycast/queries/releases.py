"""Model selection and release gate queries over the training run history."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import history
from staycast.plans.reports import find_latest_models
from staycast.queries import definitions as sql
from staycast.queries.dataset import Dataset
from staycast.schema import STATES
from staycast.sources.scratch import create_scratch_folder

_IS_NEWEST = """row_number() OVER (
    PARTITION BY workflow_id ORDER BY updated_at DESC NULLS LAST, entity_id DESC) = 1"""

_JUDGED_RUNS = f"""{sql.VALID_PREDICTIONS_CTE},
judged AS (
    SELECT * FROM training_runs JOIN (
        SELECT run_id, {sql.ROC_AUC} AS roc_auc, {sql.PASSES_RELEASE_GATE} AS passed
        FROM {sql.with_midranks("usable", "run_id")} GROUP BY run_id) ON entity_id = run_id
    WHERE status = 'Succeeded' AND roc_auc IS NOT NULL)"""


def latest_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's latest successful run and model, and report workflows with none."""
    runs = Dataset(spark, data_dir).table("training_runs")
    return find_latest_models(runs, create_scratch_folder(spark, "unsuccessful"))


LATEST_SUCCESSFUL_SQL = f"""
SELECT workflow_id, entity_id AS run_id, updated_at, artefact_id
FROM training_runs WHERE status = 'Succeeded' QUALIFY {_IS_NEWEST}"""


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workflow's latest saved model passes the release gate."""
    dataset = Dataset(spark, data_dir)
    return history.evaluate_release_gate(
        dataset.table("training_runs"), dataset.table("run_predictions")
    )


RELEASE_GATE_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE},
newest AS (
    SELECT workflow_id, entity_id AS run_id, artefact_id FROM training_runs
    WHERE status = 'Succeeded' AND artefact_id IS NOT NULL QUALIFY {_IS_NEWEST})
SELECT workflow_id, run_id, artefact_id, count(label) AS n_rows, {sql.METRIC_COLUMNS}, {sql.PASSES_RELEASE_GATE} AS passed
FROM newest LEFT JOIN usable USING (run_id) GROUP BY 1, 2, 3"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the release gate per run and state to find where a model underperforms."""
    dataset = Dataset(spark, data_dir)
    return history.evaluate_gate_by_state(
        dataset.table("run_predictions"), dataset.table("subscribers")
    )


QUALITY_GATE_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE},
homes AS (SELECT user_id, min(state) AS home FROM subscribers WHERE state IN {STATES} GROUP BY 1)
SELECT run_id, coalesce(home, 'other') AS state, count(*) AS n_rows, {sql.METRIC_COLUMNS},
    {sql.PASSES_RELEASE_GATE} AS passed
FROM usable LEFT JOIN homes USING (user_id) GROUP BY 1, 2"""


def run_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each successful run's ROC AUC to its workflow's earlier runs to detect regressions."""
    dataset = Dataset(spark, data_dir)
    return history.quality_trend(
        dataset.table("training_runs"), dataset.table("run_predictions")
    )


RUN_QUALITY_TREND_SQL = f"""
WITH {_JUDGED_RUNS}
SELECT run_id, workflow_id, roc_auc, lag(run_id) OVER w AS previous_run_id,
    lag(roc_auc) OVER w AS previous_auc,
    max(roc_auc) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier_auc
FROM judged WINDOW w AS (PARTITION BY workflow_id ORDER BY updated_at NULLS LAST, run_id)
QUALIFY updated_at IS NOT NULL"""


def parameter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ROC AUC and release gate pass counts by hyperparameter combination."""
    dataset = Dataset(spark, data_dir)
    return history.parameter_leaderboard(
        dataset.table("training_runs"), dataset.table("run_predictions")
    )


PARAMETER_LEADERBOARD_SQL = f"""
WITH {_JUDGED_RUNS}
SELECT params.lr, params.num_leaves, params.n_estimators, count(*) AS n_runs,
    avg(roc_auc) AS mean_auc, max(roc_auc) AS best_auc, count(*) FILTER (passed) AS n_passed
FROM judged
WHERE isfinite(params.lr) AND params.num_leaves IS NOT NULL AND params.n_estimators IS NOT NULL
GROUP BY ALL"""
