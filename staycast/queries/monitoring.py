"""Build the training baseline and monitor scoring requests against it."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import monitoring
from staycast.operators.features import build_feature_table
from staycast.operators.joins import ensure_parallelism
from staycast.operators.monitoring import SCORE
from staycast.operators.requests import extract_valid_features
from staycast.operators.sampling import sample_preprocessed
from staycast.operators.scoring import with_probability
from staycast.plans.baseline import baseline_job
from staycast.queries import definitions as sql
from staycast.queries.dataset import CURRENT, Dataset
from staycast.schema import NUMERIC_FEATURES
from staycast.sources.scratch import materialize, create_scratch_folder
from staycast.streaming import monitors


def baseline_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training baseline's bins and counts for each feature and the score."""
    dataset = Dataset(spark, data_dir)
    return baseline_job(
        dataset.features(), dataset.model(), create_scratch_folder(spark, "baseline")
    )


BASELINE_DISTRIBUTIONS_SQL = (
    f"WITH RECURSIVE {sql.BASELINE_CTES} SELECT * FROM baseline"
)


def sampled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deciles of the continuous features and score from 1,000 random subscriber rows."""
    dataset = Dataset(spark, data_dir)
    sample_df = build_feature_table(
        sample_preprocessed(dataset.table("subscribers"), dataset.table("calls"))
    )
    scored_df = with_probability(sample_df, dataset.model(), SCORE).select(
        *monitoring.CONTINUOUS_COLUMNS
    )
    return monitoring.compute_deciles(materialize(scored_df)).withColumnRenamed(
        "n", "n_sample"
    )


def churn_by_feature_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual and predicted churn rates per bin of each numeric feature."""
    dataset = Dataset(spark, data_dir)
    scored_df = with_probability(dataset.features(), dataset.model(), SCORE)
    projected_df = scored_df.select(*NUMERIC_FEATURES, "churn", SCORE)
    return monitoring.churn_by_feature_bin(materialize(projected_df))


CHURN_BY_FEATURE_BIN_SQL = f"""
WITH RECURSIVE {sql.BASELINE_CTES}
SELECT feature, bin, count(*) AS n_rows, sum(churn)::BIGINT AS n_left, avg(churn) AS churn_rate,
    avg(prob) AS mean_prob
FROM preprocessed_bins JOIN preprocessed_current USING (row_id)
WHERE feature IN {NUMERIC_FEATURES} GROUP BY ALL"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's feature and score drift (PSI) against the training baseline."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model()
    training_df = materialize(with_probability(dataset.features(keep=[]), model, SCORE))
    serving_df = extract_valid_features(
        ensure_parallelism(dataset.table("score_requests")), ["endpoint_id"]
    )
    scored_df = with_probability(serving_df, model, SCORE)
    return monitoring.compute_drift(
        scored_df, monitoring.build_baseline(training_df), ["endpoint_id"]
    )


FEATURE_DRIFT_SQL = (
    f"WITH RECURSIVE {sql.build_drift_ctes('endpoint_id')} SELECT * FROM drift"
)


def live_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed requests' feature values and scores per baseline bin."""
    output_path = create_scratch_folder(spark, "distributions")
    input_paths = _prepare_monitor_inputs(Dataset(spark, data_dir))
    monitors.start_distributions(
        spark, *input_paths, output_path, CURRENT
    ).awaitTermination()
    return monitors.open_distributions_table(spark, output_path).read()


LIVE_DISTRIBUTIONS_SQL = f"""
WITH RECURSIVE {sql.BINNED_REQUESTS_CTES}
SELECT feature, bin, count(row_id) AS n_requests
FROM bins LEFT JOIN served_bins USING (feature, bin) GROUP BY ALL"""


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift of the numeric features and the score from the request stream."""
    output_path = create_scratch_folder(spark, "daily-drift")
    input_paths = _prepare_monitor_inputs(Dataset(spark, data_dir))
    monitors.start_daily_drift(
        spark, *input_paths, output_path, CURRENT
    ).awaitTermination()
    return monitors.open_daily_drift_table(spark, output_path).read()


STREAM_DAILY_DRIFT_SQL = f"""
WITH RECURSIVE {sql.build_drift_ctes("request_date")}
SELECT * FROM drift WHERE feature IN {(*NUMERIC_FEATURES, SCORE)}"""


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly volume, rejections and scores per endpoint, deduplicating redeliveries."""
    dataset = Dataset(spark, data_dir)
    output_path = create_scratch_folder(spark, "traffic")
    input_paths = dataset.path("score_requests"), dataset.path("model_nodes")
    monitors.start_hourly_traffic(
        spark, *input_paths, output_path, CURRENT
    ).awaitTermination()
    return monitors.open_hourly_traffic_table(spark, output_path).read()


STREAM_HOURLY_TRAFFIC_SQL = f"""
WITH RECURSIVE {sql.SCORED_REQUESTS_CTES}
SELECT endpoint_id, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_requests, count(*) - count(prob) AS n_rejected,
    count(*) FILTER (prob > 0.5) AS n_flagged, avg(prob) AS mean_prob
FROM (SELECT DISTINCT request_id, endpoint_id, received_at FROM score_requests)
    LEFT JOIN (SELECT DISTINCT request_id, prob FROM served_current) USING (request_id)
GROUP BY ALL"""


def _prepare_monitor_inputs(dataset: Dataset) -> tuple[str, str, str]:
    """Write a baseline snapshot and return the request, model and baseline paths."""
    baseline_path = create_scratch_folder(dataset.spark, "baseline")
    baseline_job(dataset.features(), dataset.model(), baseline_path)
    return dataset.path("score_requests"), dataset.path("model_nodes"), baseline_path
