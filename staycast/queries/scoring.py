"""Queries that score current subscribers with saved models and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import campaign, comparison
from staycast.operators.scoring import with_probability
from staycast.plans import chains
from staycast.plans.backfill import backfill_job
from staycast.plans.batch_scoring import read_scores, scoring_job
from staycast.plans.incremental import delivery_job
from staycast.queries import definitions as sql
from staycast.queries.dataset import CURRENT, Dataset
from staycast.schema import STATES
from staycast.sources.files import write_csv
from staycast.sources.scratch import create_scratch_folder

_ACTIVE = f"""{sql.SCORED_SUBSCRIBERS_CTES},
active AS (
    SELECT if(state IN {STATES}, state, 'other') AS state, user_id, prob
    FROM preprocessed_current WHERE churn = 0)"""


def _score_active_subscribers(dataset: Dataset) -> DataFrame:
    return with_probability(
        dataset.features(["user_id", "state"], active_only=True), dataset.model()
    )


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's label and churn probability from the production model."""
    dataset = Dataset(spark, data_dir)
    keep_columns = ["user_id", "churn"]
    return with_probability(dataset.features(keep_columns), dataset.model()).select(
        *keep_columns, "prob"
    )


PREDICT_PROBABILITY_SQL = f"""
WITH RECURSIVE {sql.SCORED_SUBSCRIBERS_CTES} SELECT user_id, churn, prob FROM preprocessed_current"""


def score_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch scoring for active subscribers and return the rows of the score file."""
    dataset = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark, "scoring")
    write_csv(dataset.features(), f"{work_dir}/features")
    scoring_job(
        spark,
        f"{work_dir}/features",
        dataset.path("model_nodes"),
        f"{work_dir}/scores",
        CURRENT,
    )
    return read_scores(spark, f"{work_dir}/scores")


SCORE_ACTIVE_SQL = f"WITH RECURSIVE {_ACTIVE} SELECT user_id, prob FROM active"


def score_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring pipeline from the raw files and return a summary of each stage's output."""
    dataset = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark, "scoring")
    return chains.score_from_raw(
        spark,
        subscribers_path=dataset.path("subscribers"),
        calls_path=dataset.path("calls"),
        preprocessed_path=f"{work_dir}/preprocessed",
        features_path=f"{work_dir}/features",
        model_path=dataset.path("model_nodes"),
        scores_path=f"{work_dir}/scores",
        model_name=CURRENT,
    )


SCORE_FROM_RAW_SQL = f"""
WITH RECURSIVE {_ACTIVE}
SELECT unnest(['preprocess', 'features']) AS stage, count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users, NULL AS mean_prob
FROM subscribers
UNION ALL SELECT 'score', count(*), count(DISTINCT user_id), avg(prob) FROM active"""


def incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical usage and scores, merge the latest load, and return old and new scores."""
    dataset = Dataset(spark, data_dir)
    output_path = create_scratch_folder(spark, "score-book")
    input_paths = (
        dataset.path("subscribers"),
        dataset.path("calls"),
        dataset.path("model_nodes"),
    )
    return delivery_job(spark, *input_paths, output_path, CURRENT)


_ACCOUNT_SCORES = f"""{sql.SCORED_SUBSCRIBERS_CTES}
SELECT user_id, (state, area_code, intl_plan, vmail_plan, vmail_message, custserv_calls) AS account,
    day_calls + eve_calls + night_calls + intl_calls AS n_calls, prob
FROM preprocessed_current WHERE churn = 0"""

INCREMENTAL_RESCORE_SQL = f"""
WITH history AS (SELECT * FROM calls WHERE load_date < (SELECT max(load_date) FROM calls)),
earlier AS (WITH RECURSIVE calls AS (FROM history), {_ACCOUNT_SCORES}),
later AS (SELECT DISTINCT * FROM (WITH RECURSIVE {_ACCOUNT_SCORES}))
SELECT earlier.user_id, later.n_calls > earlier.n_calls AS touched, earlier.prob AS prob_before,
    later.prob AS prob_after
FROM earlier JOIN later
    ON earlier.user_id = later.user_id AND earlier.account IS NOT DISTINCT FROM later.account"""


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores for active subscriber rows as of each load date and return the history."""
    dataset = Dataset(spark, data_dir)
    output_path = create_scratch_folder(spark, "score-history")
    input_paths = (
        dataset.path("subscribers"),
        dataset.path("calls"),
        dataset.path("model_nodes"),
    )
    return backfill_job(spark, *input_paths, output_path, CURRENT)


# Use (user, day) as a composite user_id so each pair is scored on the calls loaded by that day.
SCORE_BACKFILL_SQL = f"""
WITH days AS (SELECT DISTINCT load_date AS day FROM calls),
daily_subscribers AS (
    SELECT subscribers.* REPLACE ({{'id': user_id, 'day': day}} AS user_id) FROM subscribers, days),
daily_calls AS (
    SELECT calls.* REPLACE ({{'id': user_id, 'day': day}} AS user_id)
    FROM calls JOIN days ON load_date <= day)
SELECT user_id.day AS as_of_date, user_id.id AS user_id, n_calls, prob FROM (
    WITH RECURSIVE subscribers AS (FROM daily_subscribers), calls AS (FROM daily_calls),
    {_ACCOUNT_SCORES})"""


def top_risk_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 active subscribers with the highest churn probability in each state."""
    return campaign.top_risk_by_state(
        _score_active_subscribers(Dataset(spark, data_dir))
    )


TOP_RISK_BY_STATE_SQL = f"""
WITH RECURSIVE {_ACTIVE}
SELECT state, row_number() OVER (PARTITION BY state ORDER BY prob DESC, user_id)::INT AS position,
    user_id, prob
FROM (SELECT state, user_id, max(prob) AS prob FROM active GROUP BY ALL) QUALIFY position <= 20"""


def expected_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active subscribers expected to churn, per state and overall."""
    return campaign.expected_churn_by_state(
        _score_active_subscribers(Dataset(spark, data_dir))
    )


EXPECTED_LEAVERS_SQL = f"""
WITH RECURSIVE {_ACTIVE}
SELECT coalesce(state, 'all') AS state, count(*) AS n_active,
    count(*) FILTER (prob > 0.5) AS n_flagged, sum(prob) AS expected_leavers
FROM active GROUP BY ROLLUP (active.state) HAVING count(*) > 0"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's metrics and release gate result on current labelled subscribers."""
    dataset = Dataset(spark, data_dir)
    return comparison.compare_models(dataset.features(), dataset.models()).select(
        "model_name",
        "n_rows",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "passed",
    )


COMPARE_MODELS_SQL = f"""
WITH RECURSIVE {sql.SCORED_SUBSCRIBERS_CTES},
predictions AS (SELECT model_name, churn AS label, prob FROM preprocessed_scores)
SELECT model_name, count(*) AS n_rows, {sql.METRIC_COLUMNS}, {sql.F1} AS f1, {sql.ROC_AUC} AS roc_auc,
    {sql.PASSES_RELEASE_GATE} AS passed
FROM {sql.with_midranks("predictions", "model_name")} GROUP BY model_name"""


def staged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's log loss and ROC AUC per iteration to help tune the tree count."""
    dataset = Dataset(spark, data_dir)
    metrics_df = comparison.staged_metrics(dataset.features(), dataset.models())
    return metrics_df.select("model_name", "iteration", "log_loss", "roc_auc")


STAGED_METRICS_SQL = f"""
WITH RECURSIVE {sql.SCORED_SUBSCRIBERS_CTES},
outputs AS (
    SELECT row_id, model_name, list(tree_index ORDER BY tree_index) AS indexes,
        list(leaf_value ORDER BY tree_index) AS xs
    FROM preprocessed_leaves GROUP BY ALL),
predictions AS (
    SELECT model_name, churn AS label, unnest(indexes) AS iteration,
        unnest([1 / (1 + exp(-list_sum(xs[1:k]))) FOR k IN range(1, len(xs) + 1)]) AS prob
    FROM outputs JOIN preprocessed_vectors USING (row_id))
SELECT model_name, iteration, {sql.LOG_LOSS} AS log_loss, {sql.ROC_AUC} AS roc_auc
FROM {sql.with_midranks("predictions", "model_name, iteration")} GROUP BY 1, 2"""
