"""Homomorphic multiset hashing of a text's paragraphs, implemented with Spark SQL functions.

Each paragraph is hashed to a vector of signed 16-bit integers, and a fingerprint is the sum of
these vectors, with each lane taken modulo 2**32. It depends on paragraph multiplicity but not
order, and can be updated incrementally on insertion or deletion without rereading the text.
Two different multisets collide in a given lane with probability at most 2**-16. This protects
against accidental collisions, but not against deliberate collision attacks.

A paragraph is a non-empty line. Null text, or text without paragraphs, has a zero fingerprint.
Fingerprints are encoded as lowercase hex, with eight digits per lane.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftright,
    split,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from staycast.functions.sql import quote
from staycast.llm.documents import let, sanitized_text

LANES = 64

_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the paragraphs in ``text``."""

    def add_digest(acc: Column, digest: Column) -> Column:
        return transform(
            acc, lambda n, lane: n + shiftright(xxhash64(lane, digest), 48)
        )

    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    return _lanes_to_hex(
        aggregate(digests, array_repeat(lit(0).cast("long"), LANES), add_digest)
    )


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed over the full text, or zero for null or empty text.

    Rows are processed independently, regardless of id. Empty input produces empty output. Other
    columns pass through, and an existing ``fingerprint`` column is overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint(sanitized_text()))


def add_paragraphs(base_hash: Column, paragraphs: Column) -> Column:
    """Return the fingerprint ``base_hash`` updated to include the text ``paragraphs``."""
    return _lanes_to_hex(
        zip_with(
            _hex_to_lanes(base_hash),
            _hex_to_lanes(fingerprint(paragraphs)),
            lambda a, b: a + b,
        )
    )


def remove_paragraphs(base_hash: Column, paragraphs: Column) -> Column:
    """Return the fingerprint ``base_hash`` updated to remove the text ``paragraphs``."""
    return _lanes_to_hex(
        zip_with(
            _hex_to_lanes(base_hash),
            _hex_to_lanes(fingerprint(paragraphs)),
            lambda a, b: a - b,
        )
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the similarity of two fingerprints: 1 if equal, near 0 if they share no paragraphs.

    The lanes are a random projection of the paragraph counts, so this estimates the fraction of
    paragraphs the two texts have in common (their Dice coefficient), with an error of about 0.13.
    """

    def dot(a: Column, b: Column) -> Column:
        products = zip_with(a, b, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    def dice(a: Column, b: Column) -> Column:
        return greatest(try_divide(2 * dot(a, b), dot(a, a) + dot(b, b)), lit(0.0))

    estimate = let(
        _hex_to_lanes(first), lambda a: let(_hex_to_lanes(second), lambda b: dice(a, b))
    )
    return when(first == second, 1.0).otherwise(estimate)


def aggregate_fingerprints(df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Combine row-level ``fingerprint`` values into one covering all paragraphs in each group.

    The result is independent of row order, partitioning and how paragraphs split into documents.
    """
    group = struct(*map(quote, group_keys)).alias("group")
    lanes = df.select(group, _hex_to_lanes(col("fingerprint")).alias("lanes"))
    sums = [F.sum(col("lanes")[lane]) for lane in range(LANES)]
    totals = lanes.groupBy("group").agg(array(*sums).alias("lanes"))
    return totals.select("group.*", _lanes_to_hex(col("lanes")).alias("fingerprint"))


def _lanes_to_hex(lanes: Column) -> Column:
    digits = transform(
        lanes, lambda n: lpad(F.hex(pmod(n, _MODULUS)), _LANE_DIGITS, "0")
    )
    return lower(array_join(digits, ""))


def _hex_to_lanes(hex_string: Column) -> Column:
    """Decode a hex fingerprint into an array of signed (two's complement) lane values."""

    def decode_lane(raw: Column, index: Column) -> Column:
        width = _LANE_DIGITS // 2
        unsigned = conv(F.hex(substring(raw, index * width + 1, width)), 16, 10).cast(
            "long"
        )
        return pmod(unsigned + _MODULUS // 2, _MODULUS) - _MODULUS // 2

    indices = sequence(lit(0), lit(LANES - 1))
    return let(
        unhex(hex_string),
        lambda raw: transform(indices, lambda index: decode_lane(raw, index)),
    )
