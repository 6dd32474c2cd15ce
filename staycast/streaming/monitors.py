"""Streaming jobs that monitor the volume, distributions and drift of scoring requests.

No job sets a watermark, so late requests are always counted. Each output table can be read while
its job runs. The model and baseline are pinned on the first run and reused after a restart.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from staycast.functions.clock import utc_date, utc_hour
from staycast.functions.rates import is_predicted_churn
from staycast.functions.sql import named_columns
from staycast.operators.monitoring import SCORE, compute_drift, compute_histograms
from staycast.operators.requests import score_requests, extract_valid_features
from staycast.operators.scoring import with_probability
from staycast.plans.frozen import load_pinned_model, load_pinned_model_and_baseline
from staycast.schema import NUMERIC_FEATURES
from staycast.sources.keyed import VersionedKeyedTable
from staycast.streaming.runtime import (
    BEFORE_STREAM,
    AVAILABLE_NOW,
    TriggerConfig,
    read_requests,
    state_on_disk,
    upsert_into,
)


def open_distributions_table(spark: SparkSession, path: str) -> VersionedKeyedTable:
    """Open the output table of ``start_distributions``."""
    columns = {"feature": "string", "bin": "int", "n_requests": "bigint"}
    return VersionedKeyedTable(spark, path, columns, ["feature"])


def start_distributions(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    baseline_path: str,
    output_path: str,
    model_name: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain histograms of request features and scores, using the training baseline's bins."""
    model, baseline = load_pinned_model_and_baseline(
        spark, output_path, model_path, model_name, baseline_path
    )
    table = open_distributions_table(spark, output_path)
    if table.version() is None:
        table.upsert(
            baseline.to_table(spark).selectExpr("*", "0L AS n_requests"), BEFORE_STREAM
        )
    features_df = extract_valid_features(read_requests(spark, requests_path, pace), [])
    histograms_df = compute_histograms(
        with_probability(features_df, model, SCORE), baseline.edges, []
    )
    return upsert_into(
        table,
        histograms_df.selectExpr("*", "posexplode(counts) (bin, n_requests)"),
        pace,
    )


def open_daily_drift_table(spark: SparkSession, path: str) -> VersionedKeyedTable:
    """Open the output table of ``start_daily_drift``."""
    columns = {
        "request_date": "date",
        "feature": "string",
        "n_requests": "bigint",
        "psi": "double",
    }
    return VersionedKeyedTable(spark, path, columns, ["request_date", "feature"])


def start_daily_drift(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    baseline_path: str,
    output_path: str,
    model_name: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track drift (PSI) of the numeric features and the score from the baseline, per UTC day."""
    model, baseline = load_pinned_model_and_baseline(
        spark, output_path, model_path, model_name, baseline_path
    )
    requests_df = read_requests(spark, requests_path, pace)
    dated_df = requests_df.withColumn("request_date", expr(utc_date("received_at")))
    scored_df = with_probability(
        extract_valid_features(dated_df, ["request_date"]), model, SCORE
    )
    drift_df = compute_drift(
        scored_df, baseline.only([*NUMERIC_FEATURES, SCORE]), ["request_date"]
    )
    return upsert_into(open_daily_drift_table(spark, output_path), drift_df, pace)


def open_hourly_traffic_table(spark: SparkSession, path: str) -> VersionedKeyedTable:
    """Open the output table of ``start_hourly_traffic``."""
    columns = {
        "endpoint_id": "string",
        "hour_start": "timestamp",
        "n_requests": "bigint",
        "n_rejected": "bigint",
        "n_flagged": "bigint",
        "mean_prob": "double",
    }
    return VersionedKeyedTable(spark, path, columns, ["endpoint_id", "hour_start"])


def start_hourly_traffic(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track deduplicated request counts, rejections and scores per endpoint and UTC hour.

    A duplicate can arrive at any time, so every request id is retained in the on-disk state store.
    """
    model = load_pinned_model(spark, output_path, model_path, model_name)
    results_df = score_requests(read_requests(spark, requests_path, pace), model)
    metrics_df = (
        _deduplicate_requests(
            results_df.select("request_id", "endpoint_id", "received_at", "churn_prob")
        )
        .groupBy("endpoint_id", expr(f"{utc_hour('received_at')} AS hour_start"))
        .agg(
            *named_columns(
                n_requests="count(*)",
                n_rejected="count_if(churn_prob IS NULL)",
                n_flagged=f"count_if({is_predicted_churn('churn_prob')})",
                mean_prob="avg(churn_prob)",
            )
        )
    )
    with state_on_disk(spark):
        return upsert_into(
            open_hourly_traffic_table(spark, output_path), metrics_df, pace
        )


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``.

    On a stream, ``dropDuplicates`` shuffles every duplicate, so a heavily repeated request would
    skew a single task. To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["request_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return requests_df.mapInArrow(
        deduplicate_within_batches, requests_df.schema
    ).dropDuplicates(["request_id"])
