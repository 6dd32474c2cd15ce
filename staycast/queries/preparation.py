"""Queries for each feature engineering step, plus dataset splitting and sampling."""

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.encoding import IS_ACTIVE, feature_vector
from staycast.operators import features, sampling
from staycast.operators.joins import ensure_parallelism
from staycast.plans.experiment import split_and_save_test_set
from staycast.plans.preparation import features_job, preprocess_job
from staycast.plans.wide_tables import one_hot_job, wide_usage_job
from staycast.queries import definitions as sql
from staycast.queries.dataset import Dataset
from staycast.schema import NUMERIC_FEATURES, TABLE_SCHEMAS, USAGE_INPUT_SCHEMA
from staycast.sources.files import read_csv, write_csv, write_parquet
from staycast.sources.scratch import create_scratch_folder


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw subscribers table, validating that all required columns are present."""
    return Dataset(spark, data_dir).table("subscribers")


PARQUET_SCAN_SQL = "SELECT * FROM subscribers"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user usage as gzip-compressed Parquet and read it back."""
    usage = features.usage_by_type(
        Dataset(spark, data_dir).table("calls", USAGE_INPUT_SCHEMA)
    )
    return write_parquet(
        usage, create_scratch_folder(spark, "usage"), compression="gzip"
    )


PARQUET_SINK_SQL = f"WITH {sql.USAGE_CTE} SELECT * FROM usage"


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw subscribers through CSV, preserving special characters and whitespace."""
    path = create_scratch_folder(spark, "export")
    write_csv(Dataset(spark, data_dir).table("subscribers"), path)
    return read_csv(spark, path, TABLE_SCHEMAS["subscribers"], multiline=True)


CSV_SINK_SQL = "SELECT * FROM subscribers"


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the plan flags and churn label as 1 for an exact ``yes`` and 0 otherwise."""
    return features.encode_flags(Dataset(spark, data_dir).table("subscribers"))


ENCODE_FLAGS_SQL = """
SELECT * REPLACE (
    (intl_plan IS NOT DISTINCT FROM 'yes')::INT AS intl_plan,
    (vmail_plan IS NOT DISTINCT FROM 'yes')::INT AS vmail_plan,
    (churn IS NOT DISTINCT FROM 'yes')::INT AS churn)
FROM subscribers"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric subscriber values with 0, leaving string columns unchanged."""
    subscribers = Dataset(spark, data_dir).table("subscribers")
    return features.fill_missing(subscribers, features.NUMERIC_ACCOUNT_COLUMNS)


FILL_MISSING_SQL = """
SELECT * REPLACE (
    coalesce(area_code, 0) AS area_code,
    coalesce(vmail_message, 0) AS vmail_message,
    coalesce(custserv_calls, 0) AS custserv_calls)
FROM subscribers"""


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers who have not churned."""
    return features.active(Dataset(spark, data_dir).table("subscribers"))


FILTER_ACTIVE_SQL = "SELECT * FROM subscribers WHERE churn IS DISTINCT FROM 'yes'"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active subscriber rows."""
    subscribers = Dataset(spark, data_dir).table("subscribers")
    return subscribers.selectExpr(
        "count(*) AS n_rows", f"count_if({IS_ACTIVE}) AS n_active"
    )


ROW_COUNT_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (churn IS DISTINCT FROM 'yes') AS n_active
FROM subscribers"""


def usage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot calls into per-user minutes and call counts for each predefined call type."""
    return features.usage_by_type(
        Dataset(spark, data_dir).table("calls", USAGE_INPUT_SCHEMA)
    )


USAGE_PIVOT_SQL = f"WITH {sql.USAGE_CTE} SELECT * FROM usage"


def attach_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join usage onto the raw subscribers. Usage is null for subscribers with no calls."""
    dataset = Dataset(spark, data_dir)
    usage = features.usage_by_type(dataset.table("calls", USAGE_INPUT_SCHEMA))
    return features.join_usage(dataset.table("subscribers"), usage)


ATTACH_USAGE_SQL = (
    f"WITH {sql.USAGE_CTE} SELECT * FROM subscribers LEFT JOIN usage USING (user_id)"
)


def preprocess_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job and return its output: subscribers with usage per call type."""
    dataset = Dataset(spark, data_dir)
    output_path = create_scratch_folder(spark, "preprocessed")
    return preprocess_job(
        spark, dataset.path("subscribers"), dataset.path("calls"), output_path
    )


PREPROCESS_SUBSCRIBERS_SQL = f"WITH {sql.PREPROCESSED_CTES} SELECT * FROM preprocessed"


def one_hot_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each subscriber's area code and state using the predefined categories."""
    subscribers = Dataset(spark, data_dir).table(
        "subscribers", ["user_id", "area_code", "state"]
    )
    return features.one_hot(subscribers).drop("area_code", "state")


ONE_HOT_FIXED_SQL = f"SELECT user_id, {sql.INDICATOR_COLUMNS} FROM subscribers"


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature columns in model input order, excluding the key and label."""
    return Dataset(spark, data_dir).features(keep=[])


_FEATURE_COLUMNS = f"{', '.join(f'{name} AS {name}' for name in NUMERIC_FEATURES)}, {sql.INDICATOR_COLUMNS}"
PROJECT_FEATURES_SQL = (
    f"WITH {sql.PREPROCESSED_CTES} SELECT {_FEATURE_COLUMNS} FROM preprocessed"
)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each subscriber's features into a single vector."""
    features_df = Dataset(spark, data_dir).features(keep=["user_id"])
    return features_df.selectExpr("user_id", f"{feature_vector()} AS features")


ASSEMBLE_FEATURES_SQL = f"""
WITH {sql.PREPROCESSED_CTES} SELECT user_id, {sql.FEATURE_VECTOR} AS features FROM preprocessed"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preprocessing and encoding, and return the rows of the feature CSV."""
    dataset = Dataset(spark, data_dir)
    work_dir = create_scratch_folder(spark, "features")
    preprocess_job(
        spark,
        dataset.path("subscribers"),
        dataset.path("calls"),
        f"{work_dir}/preprocessed",
    )
    return features_job(spark, f"{work_dir}/preprocessed", f"{work_dir}/features")


FEATURE_TABLE_SQL = f"""
WITH {sql.PREPROCESSED_CTES}
SELECT {_FEATURE_COLUMNS}, churn AS Churn, user_id AS User_id FROM preprocessed"""


def one_hot_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all observed area codes and states, write them, and return them as arrays."""
    subscribers = Dataset(spark, data_dir).table("subscribers")
    encoded = one_hot_job(
        ensure_parallelism(subscribers), create_scratch_folder(spark, "one-hot")
    )
    return encoded.selectExpr(
        "user_id", "area_code AS area_indicators", "state AS state_indicators"
    )


ONE_HOT_LEARNED_SQL = """
SELECT user_id,
    [(v IS NOT DISTINCT FROM area_code)::INT FOR v IN areas] AS area_indicators,
    [(v IS NOT DISTINCT FROM state)::INT FOR v IN states] AS state_indicators
FROM (SELECT *,
    (SELECT list_sort(list_distinct(list(area_code))) FROM subscribers) AS areas,
    (SELECT list_sort(list_distinct(list(state))) FROM subscribers) AS states
    FROM subscribers)"""


def long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot per-user usage over all observed call types, write it, and return it as arrays."""
    calls = Dataset(spark, data_dir).table("calls", USAGE_INPUT_SCHEMA)
    return wide_usage_job(calls, create_scratch_folder(spark, "wide-usage"))


LONG_TO_WIDE_SQL = """
WITH pairs AS (
    SELECT user_id, call_type, sum(duration) FILTER (isfinite(duration)) AS mins,
        count(*) FILTER (isfinite(duration)) AS n_calls
    FROM calls WHERE user_id IS NOT NULL AND call_type IS NOT NULL GROUP BY ALL),
callers AS (
    SELECT user_id, map_from_entries(list((call_type, {'mins': mins, 'n': n_calls}))) AS own,
        (SELECT list_sort(list(DISTINCT call_type)) FROM pairs) AS kinds
    FROM pairs GROUP BY user_id)
SELECT user_id, [coalesce(own[k].mins, 0) FOR k IN kinds] AS mins,
    [coalesce(own[k].n, 0) FOR k IN kinds] AS n_calls
FROM callers"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of subscribers, rounded up, for validation."""
    labels = Dataset(spark, data_dir).table("subscribers", ["user_id", "churn"])
    return sampling.holdout_split(features.encode_flags(labels, ["churn"]))


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature table 70/20/10, save the test set, and return each row's split."""
    split_df = split_and_save_test_set(
        Dataset(spark, data_dir).features(), create_scratch_folder(spark, "test")
    )
    return split_df.selectExpr("User_id AS user_id", "Churn AS churn", "split")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric features for exactly 1,000 random subscriber rows, or all rows if fewer."""
    dataset = Dataset(spark, data_dir)
    sample_df = sampling.sample_preprocessed(
        dataset.table("subscribers"), dataset.table("calls")
    )
    return sample_df.select("user_id", *(name.lower() for name in NUMERIC_FEATURES))
