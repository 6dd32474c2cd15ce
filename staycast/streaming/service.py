"""Score each request with the model that was active when the request was received."""

from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.sql import to_ddl, literal
from staycast.model import TreeModel
from staycast.operators.joins import ensure_parallelism
from staycast.operators.monitoring import SCORE, Baseline
from staycast.operators.requests import extract_valid_features
from staycast.operators.scoring import with_probability
from staycast.plans.baseline import load_baseline
from staycast.plans.service import ServingPeriod, load_serving_schedule
from staycast.sources.editions import append_batch_idempotently
from staycast.sources.ledger import CommitLog
from staycast.sources.models import load_model
from staycast.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    create_stream_writer,
    read_stream,
)

RESPONSE_SCHEMA = {
    "request_id": "bigint",
    "model_name": "string",
    "churn_prob": "double",
    "score_bin": "int",
}


def start_service(
    spark: SparkSession,
    requests_path: str,
    service_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a response for every valid request, picking up new model releases without a restart.

    The model is selected by ``received_at`` alone, so late and redelivered requests use the same
    model as if they had arrived on time. ``score_bin`` is the score's bin in that model's baseline.
    """
    commit_log = CommitLog(spark, service_path)

    @lru_cache(1)
    def get_serving_schedule(n_commits: int) -> list[ServingPeriod]:
        return load_serving_schedule(spark, service_path)

    @lru_cache(4)
    def load_model_and_baseline(path: str) -> tuple[TreeModel, Baseline]:
        return load_model(spark, f"{path}/model"), load_baseline(
            spark, f"{path}/baseline"
        )

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        periods = get_serving_schedule(len(commit_log))
        period_mask = requests_df.agg(
            *(bool_or(_is_received_during(period)) for period in periods)
        ).first()
        response_dfs = [
            _build_responses(
                ensure_parallelism(requests_df.filter(_is_received_during(period))),
                period.name,
                *load_model_and_baseline(period.folder),
            )
            for period, has_requests in zip(periods, period_mask, strict=True)
            if has_requests
        ]
        if response_dfs:
            append_batch_idempotently(
                reduce(DataFrame.union, response_dfs), output_path, str(batch_id)
            )

    get_serving_schedule(len(commit_log))
    stream_df = read_stream(spark, requests_path, "score_requests", pace)
    return (
        create_stream_writer(stream_df, output_path, pace)
        .foreachBatch(process_batch)
        .start()
    )


def read_service_responses(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the responses that ``start_service`` has written so far."""
    return spark.read.schema(to_ddl(RESPONSE_SCHEMA)).parquet(output_path)


def _is_received_during(period: ServingPeriod) -> Column:
    received_at = col("received_at")
    start_condition = lit(True) if period.start is None else received_at >= period.start
    return (
        start_condition
        if period.end is None
        else start_condition & (received_at < period.end)
    )


def _build_responses(
    requests_df: DataFrame, model_name: str, model: TreeModel, baseline: Baseline
) -> DataFrame:
    scored_df = with_probability(
        extract_valid_features(requests_df, ["request_id"]), model, "churn_prob"
    )
    exceeds_edge_exprs = [
        f"int(churn_prob > {literal(edge)})" for edge in baseline.edges[SCORE]
    ]
    new_columns = {
        "model_name": lit(model_name),
        "score_bin": expr(" + ".join(["0", *exceeds_edge_exprs])),
    }
    return scored_df.withColumns(new_columns).select(*RESPONSE_SCHEMA)
