"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staycast.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Set up the session's shared directory for ``DataFrame.checkpoint`` and return its path.

    The directory must be configured, except in local mode, which falls back to a temporary one.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="staycast-")
        storage.remove_at_exit(spark, root)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    path = f"{ensure_checkpoint_root(spark)}/staycast-{purpose}-{uuid.uuid4().hex}"
    storage.make_temporary_folder(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Downstream steps then see identical floating-point sums, benefit from column pruning and plan
    joins using the table's actual size. The data survives executor loss.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each write in this context, not at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Like ``materialize``, but row-oriented and preserving partitioning."""
    ensure_checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # Spark does not delete checkpoint files on application exit.
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    storage.remove_at_exit(df.sparkSession, checkpoint_path)
    return checkpointed_df
