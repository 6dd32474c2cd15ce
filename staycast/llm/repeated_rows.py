"""Number duplicate rows without shuffling all rows of a hot key to one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from staycast.llm.documents import pack_rows, row_key
from staycast.sources.scratch import materialize

# Rows with the same key are spread across up to this many tasks.
SALTS_PER_KEY = 4096


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any id is duplicated, treating nulls as equal. Only ``doc_id`` is read."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def pack_with_copy_number(docs: DataFrame) -> DataFrame:
    """Pack the rows, adding ``key`` and ``copy``, the row number within that key."""
    packed = pack_rows(docs, key=row_key())
    return (
        with_copy_number(packed, "key")
        if has_duplicate_ids(docs)
        else packed.withColumn("copy", lit(1))
    )


def with_copy_number(df: DataFrame, key: str) -> DataFrame:
    """Add ``copy``, a 1-based row number within each non-null ``key``, in arbitrary order.

    Identical rows have no column to salt by, so the salt comes from their physical position. It is
    materialized to keep it stable across retries. Rows are numbered within each salt bucket, and
    only the bucket counts are shuffled by key alone.
    """
    salt = pmod(xxhash64(monotonically_increasing_id()), SALTS_PER_KEY)
    salted = materialize(
        df.withColumns({"share": salt, "seat": monotonically_increasing_id()})
    )
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("share")) - col(
        "count"
    )
    salt_offsets = (
        salted.groupBy(key, "share")
        .count()
        .select(key, "share", offset.alias("earlier"))
    )
    copy_number = col("earlier") + row_number().over(
        Window.partitionBy(key, "share").orderBy("seat")
    )
    return salted.join(salt_offsets, [key, "share"]).select(
        *df.columns, copy_number.alias("copy")
    )
