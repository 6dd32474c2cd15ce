"""Shared streaming utilities: file sources, trigger configuration and the upsert sink."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from staycast.functions.sql import to_ddl, literal
from staycast.operators.joins import ensure_parallelism
from staycast.schema import TABLE_SCHEMAS
from staycast.sources import storage
from staycast.sources.keyed import VersionedKeyedTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    With an ``interval`` such as ``"1 minute"``, the job keeps running on a processing-time trigger.
    Without one, it processes the available files and stops, which suits scheduled runs.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = TriggerConfig()

# Version of a table's initial contents, before its stream starts. Micro-batch versions start at 1.
BEFORE_STREAM = 0

# Per-type sentinels that mark a column as missing from a file. They never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-7046029254386353131L",
    "double": "-7.046029254386353E-271D",
    "string": "'absent-9e3779b97f4a7c15'",
    "timestamp": "TIMESTAMP'1604-06-02 09:25:43.863531Z'",
    "date": "DATE'1604-06-02'",
}

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already configured.

    State with a row per user or per request would exceed the executors' heap memory.
    """
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_stream(
    spark: SparkSession, path: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the declared schema of ``table_name``.

    Any micro-batch fails if one of its files is missing a column that the job uses. Spark would
    silently read that column as nulls, so a sentinel default value is used to detect it.
    """
    schema = StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name]))
    validation_exprs = []
    for name, dtype in TABLE_SCHEMAS[table_name].items():
        schema[name].metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]}
        error_expr = (
            f"raise_error({literal(f'a file in {path} lacks the column {name}')})"
        )
        validation_exprs.append(
            f"if({name} = {_MISSING_COLUMN_SENTINELS[dtype]}, {error_expr}, {name}) AS {name}"
        )
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob matching only this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema)
    # By default the source ignores files much older than the newest one it has seen.
    reader = reader.options(
        maxFileAge="36500d", maxFilesPerTrigger=trigger_config.files_per_batch
    )
    return reader.parquet(path).selectExpr(*validation_exprs)


def read_requests(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the scoring requests at ``path`` as a stream.

    Decoding is expensive, so the stream is repartitioned when there are few input files.
    """
    backlog_df = spark.read.schema(to_ddl(TABLE_SCHEMAS["score_requests"])).parquet(
        path
    )
    return ensure_parallelism(
        read_stream(spark, path, "score_requests", trigger_config), backlog_df
    )


def create_stream_writer(
    df: DataFrame, output_path: str, trigger_config: TriggerConfig
) -> DataStreamWriter:
    """Create a stream writer with the given trigger and a checkpoint under ``output_path``."""
    writer = df.writeStream.option("checkpointLocation", f"{output_path}/_checkpoint")
    if trigger_config.interval:
        return writer.trigger(processingTime=trigger_config.interval)
    return writer.trigger(availableNow=True)


def upsert_into(
    table: VersionedKeyedTable,
    agg_df: DataFrame,
    trigger_config: TriggerConfig,
    then: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, writing only the keys each micro-batch changed.

    The ``then`` callback runs after each micro-batch is written, and again if it is replayed.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = BEFORE_STREAM + 1 + batch_id
        if not table.upsert(batch_df, version):
            # This batch was already written before a restart. Force evaluation with a no-op write,
            # because Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        if then:
            then()

    return (
        create_stream_writer(agg_df, table.path, trigger_config)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )
