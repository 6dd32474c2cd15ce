"""Streaming jobs that score and log requests as they arrive.

Both jobs are stateless and write through Spark's file sink, whose commit log provides exactly-once
output. Read their output with the functions in this module, which honour that log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.sql import to_ddl
from staycast.operators.requests import score_requests, build_log_entries
from staycast.schema import TABLE_SCHEMAS
from staycast.sources.models import load_model
from staycast.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    create_stream_writer,
    read_requests,
)

SCORING_RESULT_SCHEMA = TABLE_SCHEMAS["score_requests"] | {
    "error": "string",
    "churn_prob": "double",
    "outcome": "string",
}
PREDICTION_LOG_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "request_body": "string",
    "features": "array<double>",
    "output": "double",
}


def start_scoring(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a response for each valid request, and the body and error for each invalid one.

    Responses and rejections are two partitions of one sink, so they are committed together.
    """
    model = load_model(spark, model_path, model_name)
    results_df = score_requests(
        read_requests(spark, requests_path, pace), model
    ).selectExpr(
        "* EXCEPT (body)",
        "if(error IS NULL, NULL, body) AS body",
        "if(error IS NULL, 'reply', 'reject') AS outcome",
    )
    return create_stream_writer(results_df, output_path, pace).start(
        output_path, "parquet", partitionBy="outcome"
    )


def read_replies(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the responses that ``start_scoring`` has written so far."""
    results_df = spark.read.schema(to_ddl(SCORING_RESULT_SCHEMA)).parquet(output_path)
    return results_df.filter("outcome = 'reply'").select("request_id", "churn_prob")


def read_rejected_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the requests that ``start_scoring`` rejected, each with its ``error``."""
    results_df = spark.read.schema(to_ddl(SCORING_RESULT_SCHEMA)).parquet(output_path)
    return results_df.filter("outcome = 'reject'").drop("churn_prob", "outcome")


def start_prediction_log(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every valid request to a log, with its feature vector and the model's output."""
    model = load_model(spark, model_path, model_name)
    entries_df = build_log_entries(read_requests(spark, requests_path, pace), model)
    return create_stream_writer(entries_df, output_path, pace).start(
        output_path, "parquet"
    )


def read_prediction_log(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the log entries that ``start_prediction_log`` has written so far."""
    return spark.read.schema(to_ddl(PREDICTION_LOG_SCHEMA)).parquet(output_path)
