"""Model serving queries: request parsing, stream scoring, and quality and parity checks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import requests
from staycast.operators.joins import ensure_parallelism
from staycast.plans.service import open_service, release_model
from staycast.queries import definitions as sql
from staycast.queries.dataset import CANDIDATE, CURRENT, Dataset
from staycast.schema import AREA_CODES, STATES
from staycast.sources.scratch import materialize, create_scratch_folder
from staycast.streaming import serving
from staycast.streaming.service import read_service_responses, start_service

# Scheduled cutover time for the candidate model.
RELEASE_TIME = datetime(2025, 3, 17, tzinfo=UTC)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into typed columns, with an error code if it cannot be scored."""
    decoded = requests.decode(
        ensure_parallelism(Dataset(spark, data_dir).table("score_requests"))
    )
    return decoded.select("request_id", "error", *requests.VALUE_COLUMNS)


JSON_RECORDS_SQL = f"""
WITH {sql.DECODED_REQUESTS_CTES} SELECT * EXCLUDE (endpoint_id, received_at, body) FROM decoded"""


def request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate requests, malformed requests and unknown categories per endpoint."""
    return requests.request_quality(
        ensure_parallelism(Dataset(spark, data_dir).table("score_requests"))
    )


REQUEST_QUALITY_SQL = f"""
WITH {sql.DECODED_REQUESTS_CTES}
SELECT endpoint_id, count(*) AS n_deliveries, count(DISTINCT request_id) AS n_requests,
    count(DISTINCT request_id) FILTER (error = 'bad_json') AS n_bad_json,
    count(DISTINCT request_id) FILTER (error = 'missing_key') AS n_missing_key,
    count(DISTINCT request_id) FILTER (error = 'bad_value') AS n_bad_value,
    count(DISTINCT request_id) FILTER (error IS NULL) AS n_valid,
    n_valid - count(DISTINCT request_id) FILTER (state IN {STATES}) AS n_unlisted_state,
    n_valid - count(DISTINCT request_id) FILTER (area_code IN {AREA_CODES}) AS n_unlisted_area
FROM decoded GROUP BY endpoint_id"""


def serving_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's batch score with the score from the serving path."""
    dataset = Dataset(spark, data_dir)
    return requests.check_serving_parity(dataset.preprocessed(), dataset.model())


SERVING_PARITY_SQL = f"""
WITH RECURSIVE {sql.SCORED_SUBSCRIBERS_CTES}
SELECT user_id, prob AS batch_prob, prob AS served_prob, true AS same_features
FROM preprocessed_current"""


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate and production model predictions on historical requests, per endpoint."""
    dataset = Dataset(spark, data_dir)
    models = dataset.models()
    requests_df = ensure_parallelism(dataset.table("score_requests"))
    return requests.shadow_comparison(requests_df, models[CURRENT], models[CANDIDATE])


SHADOW_SCORING_SQL = f"""
WITH RECURSIVE {sql.SCORED_REQUESTS_CTES},
answers AS (
    SELECT endpoint_id, request_id, max(prob) FILTER (model_name = 'current') AS a,
        max(prob) FILTER (model_name = 'candidate') AS b
    FROM served_scores GROUP BY ALL)
SELECT endpoint_id, count(*) AS n_requests, count(*) FILTER (a > 0.5) AS n_current,
    count(*) FILTER (b > 0.5) AS n_candidate,
    count(*) FILTER ((a > 0.5) != (b > 0.5)) AS n_disagree,
    avg(abs(a - b)) AS mean_gap, max(abs(a - b)) AS max_gap
FROM answers GROUP BY endpoint_id"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests in a streaming query and return the responses."""
    dataset = Dataset(spark, data_dir)
    output_path = create_scratch_folder(spark, "answers")
    input_paths = dataset.path("score_requests"), dataset.path("model_nodes")
    serving.start_scoring(spark, *input_paths, output_path, CURRENT).awaitTermination()
    return serving.read_replies(spark, output_path)


STREAM_SCORING_SQL = f"""
WITH RECURSIVE {sql.SCORED_REQUESTS_CTES} SELECT request_id, prob AS churn_prob FROM served_current"""


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid requests with their features and scores to the prediction log, and return it."""
    dataset = Dataset(spark, data_dir)
    output_path = create_scratch_folder(spark, "prediction-log")
    input_paths = dataset.path("score_requests"), dataset.path("model_nodes")
    serving.start_prediction_log(
        spark, *input_paths, output_path, CURRENT
    ).awaitTermination()
    return serving.read_prediction_log(spark, output_path)


PREDICTION_LOG_SQL = f"""
WITH RECURSIVE {sql.SCORED_REQUESTS_CTES}
SELECT request_id, received_at, body AS request_body, features, prob AS output
FROM served_current"""


def stream_model_release(
    spark: SparkSession, data_dir: str, release_time: datetime = RELEASE_TIME
) -> DataFrame:
    """Gate the candidate, then score each streamed request with the model live when it arrived."""
    dataset = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark, "service")
    features = materialize(dataset.features())
    model_path = dataset.path("model_nodes")
    service_path = f"{work_dir}/service"
    responses_path = f"{work_dir}/replies"
    open_service(features, service_path, model_path, CURRENT)
    release_model(features, service_path, model_path, release_time, CANDIDATE)
    start_service(
        spark, dataset.path("score_requests"), service_path, responses_path
    ).awaitTermination()
    return read_service_responses(spark, responses_path)


STREAM_MODEL_RELEASE_SQL = f"""
WITH RECURSIVE {sql.SCORED_SUBSCRIBERS_CTES}, {sql.SCORED_REQUESTS_CTES},
gates AS (
    SELECT model_name, {sql.PASSES_RELEASE_GATE} AS passed, list(prob ORDER BY prob) AS xs
    FROM (SELECT model_name, churn AS label, prob FROM preprocessed_scores) GROUP BY model_name),
score_edges AS MATERIALIZED (
    SELECT model_name, list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM gates)
SELECT request_id, model_name, prob AS churn_prob,
    coalesce(len([e FOR e IN edges IF e < prob]), 0)::INT AS score_bin
FROM served_scores LEFT JOIN score_edges USING (model_name)
WHERE model_name = if(
    received_at >= TIMESTAMPTZ '{RELEASE_TIME}'
        AND (SELECT passed FROM gates WHERE model_name = 'candidate'), 'candidate', 'current')"""
