"""Preprocessing and feature encoding jobs that turn raw files into the feature CSV.

Each job publishes its output as a new edition, so a failed rerun leaves the previous output intact.
"""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators.features import build_feature_table, preprocess
from staycast.schema import (
    FEATURE_FILE_SCHEMA,
    PREPROCESSED_SCHEMA,
    TABLE_SCHEMAS,
    USAGE_INPUT_SCHEMA,
)
from staycast.sources.editions import resolve_committed_path, publishing
from staycast.sources.files import (
    read_csv,
    read_parquet,
    require_no_path_overlap,
    write_csv,
    write_parquet,
)


def preprocess_job(
    spark: SparkSession, subscribers_path: str, calls_path: str, preprocessed_path: str
) -> DataFrame:
    """Write subscribers with their usage by call type as gzip Parquet, and return the table."""
    require_no_path_overlap(spark, preprocessed_path, subscribers_path, calls_path)
    subscribers = read_parquet(spark, subscribers_path, TABLE_SCHEMAS["subscribers"])
    calls = read_parquet(spark, calls_path, USAGE_INPUT_SCHEMA)
    preprocessed = preprocess(subscribers, calls)
    with publishing(spark, preprocessed_path, "preprocessed-table") as folder:
        return write_parquet(preprocessed, folder, compression="gzip")


def features_job(
    spark: SparkSession, preprocessed_path: str, features_path: str
) -> DataFrame:
    """Encode the preprocessed table, write the feature CSV and return the feature table."""
    require_no_path_overlap(spark, features_path, preprocessed_path)
    preprocessed = read_preprocessed(spark, preprocessed_path)
    with publishing(spark, features_path, "feature-table") as folder:
        write_csv(build_feature_table(preprocessed), folder)
    return read_features(spark, folder)


def read_preprocessed(spark: SparkSession, preprocessed_path: str) -> DataFrame:
    """Read the preprocessed table, validating its completeness and schema."""
    return read_parquet(
        spark, resolve_committed_path(spark, preprocessed_path), PREPROCESSED_SCHEMA
    )


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    """Read the feature CSV, validating its completeness, header and types."""
    return read_csv(
        spark, resolve_committed_path(spark, features_path), FEATURE_FILE_SCHEMA
    )
