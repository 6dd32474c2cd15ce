"""Queries that process the calls as a stream and return the final output tables."""

from pyspark.sql import DataFrame, SparkSession

from staycast.plans.incremental import score_table, usage_table
from staycast.queries import definitions as sql
from staycast.queries.dataset import CURRENT, Dataset
from staycast.schema import CALL_TYPES
from staycast.sources.scratch import create_scratch_folder
from staycast.streaming import usage


def stream_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return each caller's total minutes and call count per known call type."""
    output_path = create_scratch_folder(spark, "usage")
    usage.start_usage(
        spark, Dataset(spark, data_dir).path("calls"), output_path
    ).awaitTermination()
    return usage_table(spark, output_path).read()


STREAM_USAGE_UPSERT_SQL = f"WITH {sql.USAGE_CTE} SELECT * FROM usage"


def stream_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore active subscribers as calls arrive and return their call counts and scores."""
    dataset = Dataset(spark, data_dir)
    output_path = create_scratch_folder(spark, "score-book")
    input_paths = (
        dataset.path("subscribers"),
        dataset.path("calls"),
        dataset.path("model_nodes"),
    )
    usage.start_rescoring(spark, *input_paths, output_path, CURRENT).awaitTermination()
    return score_table(spark, output_path).read().drop("account")


STREAM_RESCORING_SQL = f"""
WITH RECURSIVE {sql.SCORED_SUBSCRIBERS_CTES}
SELECT user_id, day_calls + eve_calls + night_calls + intl_calls AS n_calls, prob
FROM preprocessed_current WHERE churn = 0"""


def stream_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, minutes and late-arriving records per UTC day and known call type."""
    calls_path = Dataset(spark, data_dir).path("calls")
    output_path = create_scratch_folder(spark, "daily-usage")
    usage.start_daily_usage(spark, calls_path, output_path).awaitTermination()
    return usage.open_daily_usage_table(spark, output_path).read()


STREAM_DAILY_USAGE_SQL = f"""
SELECT call_date, call_type, count(*) AS n_calls, sum(duration) AS mins,
    count(*) FILTER (load_date > call_date) AS n_late
FROM (SELECT *, (started_at AT TIME ZONE 'UTC')::DATE AS call_date FROM calls)
WHERE call_type IN {CALL_TYPES} AND isfinite(duration) AND started_at IS NOT NULL
GROUP BY ALL"""
