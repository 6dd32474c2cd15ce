"""Detect near-duplicate documents with SimHash.

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component is a group. Only fingerprints are shuffled to find the groups, and they are deduplicated
first, so a text with millions of copies is a single node.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from staycast.llm import pigeonhole
from staycast.llm.components import connected_components
from staycast.llm.documents import row_key, unpack_rows, sanitized_text
from staycast.llm.repeated_rows import pack_with_copy_number
from staycast.operators.joins import salted_join, with_group_aggregates
from staycast.sources.scratch import materialize

HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: bits set in over half its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. A text shorter than a shingle counts as one shingle, and one without words gives 0.
    """
    words = text.lower().split()
    shifted_words = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Apply ``simhash`` to a non-null text column."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its group's smallest id.

    Null and empty texts have fingerprint 0 and are grouped like any other. A group whose ids are
    all null has a null ``component_id``. Duplicate rows are preserved, empty input gives empty
    output, and other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the earliest row of each group, with all its columns. Exact duplicates are kept once."""
    deduped = pack_with_copy_number(docs).filter("copy = 1")
    groups = _assign_duplicate_groups(unpack_rows(deduped), shingle_words, max_distance)
    return unpack_rows(
        deduped.join(groups.filter("key = first_key"), "key", "left_semi")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    simhash_col = fingerprint(sanitized_text(), shingle_words)
    fingerprints = materialize(
        docs.select(row_key().alias("key"), "doc_id", simhash_col.alias("fingerprint"))
    )
    nodes = materialize(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        pigeonhole.find_hamming_edges(nodes, max_distance)
    ).toDF("fingerprint", "root")
    assignments = salted_join(fingerprints, roots, ["fingerprint"], "key", "left")
    assignments = assignments.withColumn("root", coalesce("root", "fingerprint"))
    group_aggs = {"component_id": "min(doc_id)", "first_key": "min(key)"}
    return with_group_aggregates(assignments, ["root"], "key", group_aggs)
