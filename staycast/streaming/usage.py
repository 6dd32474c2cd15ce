"""Streaming jobs that incrementally update usage totals and scores as call records arrive.

No job sets a watermark, so late records are always counted. Each output table can be read while
its job runs.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.clock import utc_date
from staycast.functions.encoding import IS_VALID_CALL
from staycast.functions.sql import named_columns
from staycast.operators.features import usage_by_type
from staycast.plans.frozen import load_pinned_model
from staycast.plans.incremental import ScoreStore, usage_table
from staycast.schema import TABLE_SCHEMAS
from staycast.sources.files import read_parquet, create_small_dataframe
from staycast.sources.keyed import VersionedKeyedTable
from staycast.streaming.runtime import (
    BEFORE_STREAM,
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    state_on_disk,
    upsert_into,
)


def start_usage(
    spark: SparkSession,
    calls_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain minutes and call counts per user and call type, readable through ``usage_table``."""
    totals_df = usage_by_type(read_stream(spark, calls_path, "calls", pace))
    with state_on_disk(spark):
        return upsert_into(usage_table(spark, output_path), totals_df, pace)


def start_rescoring(
    spark: SparkSession,
    subscribers_path: str,
    calls_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update the active subscribers' scores, readable through ``score_table``.

    All active subscribers are first scored with zero usage. Each micro-batch then rescores only
    users whose usage changed. The model is pinned on the first run and reused after a restart.
    """
    subscribers_df = read_parquet(spark, subscribers_path, TABLE_SCHEMAS["subscribers"])
    model = load_pinned_model(spark, output_path, model_path, model_name)
    score_store = ScoreStore(output_path, subscribers_df, model)
    score_store.bucket_subscribers()
    score_store.open(
        create_small_dataframe(spark, [], score_store.usage.columns), BEFORE_STREAM
    )
    totals_df = usage_by_type(
        read_stream(spark, calls_path, "calls", pace).filter(IS_VALID_CALL)
    )
    with state_on_disk(spark):
        return upsert_into(score_store.usage, totals_df, pace, then=score_store.rescore)


def open_daily_usage_table(spark: SparkSession, path: str) -> VersionedKeyedTable:
    """Open the output table of ``start_daily_usage``."""
    columns = {
        "call_date": "date",
        "call_type": "string",
        "n_calls": "bigint",
        "mins": "double",
        "n_late": "bigint",
    }
    return VersionedKeyedTable(spark, path, columns, ["call_date", "call_type"])


def start_daily_usage(
    spark: SparkSession,
    calls_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain totals per call type and UTC day, updating earlier days when late records arrive."""
    totals_df = (
        read_stream(spark, calls_path, "calls", pace)
        .filter(f"{IS_VALID_CALL} AND started_at IS NOT NULL")
        .withColumn("call_date", expr(utc_date("started_at")))
        .groupBy("call_date", "call_type")
        .agg(
            *named_columns(
                n_calls="count(*)",
                mins="sum(duration)",
                n_late="count_if(load_date > call_date)",
            )
        )
    )
    return upsert_into(open_daily_usage_table(spark, output_path), totals_df, pace)
