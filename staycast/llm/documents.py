"""Shared input contract and helpers for the document operators in this package.

A document table has an integer ``doc_id``, a string ``text`` and any number of extra columns.
Unless an operator documents otherwise:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Ids may be null or duplicated, and entire rows may be duplicated. Every row gets its own result.
  "Earlier" means a smaller id; null ids sort last, and a hash of the text breaks ties.
- Empty input produces empty output.
- Extra columns pass through regardless of name, except that a column added by the operator
  overwrites an existing column with the same name.
- The input may be read more than once, so it must be deterministic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# Matches a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = 2**63 - 1


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern`` from ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), body)[0]


def row_key() -> Column:
    """Return a compact, non-null document sort key that only duplicate rows share."""
    key = struct(coalesce("doc_id", lit(_MAX_DOC_ID)), xxhash64("doc_id", "text"))
    # Match the type the key has when read back from storage, so joins on it need no cast. A cast
    # would keep the next step from reusing the existing partitioning on the key.
    return key.cast("struct<id: bigint, content: bigint>")


def pack_rows(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct and add ``temp_columns``, avoiding name collisions."""
    return docs.select(
        struct("*").alias("doc"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unpack_rows(packed: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and append ``new_columns``, replacing same-named ones in place."""
    field_names = packed.schema["doc"].dataType.names
    columns = {name.lower(): col("doc")[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in new_columns.items()}
    return packed.select(*columns.values())


def with_struct_fields(
    docs: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add the given fields of ``struct_col`` to ``docs`` as top-level columns."""
    return docs.withColumns({name: struct_col[name] for name in field_names})


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` ids per class as ``doc_id``, ``text``, ``label``, ``weight``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and an id with
    both counts as 1. Ids are sampled by hash, and ``weight`` is the number of labelled ids each
    sample represents. If an id has multiple texts, the lexicographically smallest is used.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        class_size = class_sizes.get(label, 1)
        # Prefilter by hash bucket, with a safety margin, so a single task can sort the rest.
        bucket = pmod(xxhash64("doc_id"), class_size)
        candidates = valid_labels.filter(
            (col("label") == label) & (bucket < 2 * max_per_class + 50)
        )
        sampled = candidates.orderBy(bucket, "doc_id").limit(max_per_class)
        return sampled.withColumn("weight", lit(max(1.0, class_size / max_per_class)))

    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min(sanitized_text()).alias("text"))
    )
