"""Remove lines that duplicate an earlier line in the corpus, exactly or within one edit.

An edit inserts, deletes or replaces one unit, by default a word. Two distinct lines are one edit
apart if and only if deleting a unit from one gives the other, or deleting the same position from
both makes them equal. Each line therefore emits hash keys for itself and its deletion variants.
Lines are matched on these keys, matches are verified on the units, and the later line is removed.

Exact duplicates are removed first by aggregation. A single edit leaves a line's first or second
half unchanged, so a line that shares neither with another line has no near duplicate and skips
variant generation. Within a key, each line is paired with one earlier match rather than all others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    lag,
    length,
    lit,
    pmod,
    posexplode,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from staycast.llm import ragged
from staycast.llm.documents import WORD, let, unpack_rows, words
from staycast.llm.repeated_rows import pack_with_copy_number
from staycast.operators.joins import with_group_aggregates
from staycast.sources.scratch import freeing_shuffles, materialize

# Unit pattern for character-level edits.
CHARACTER = r"[^\r]"

# Number of salt buckets. Lines that share a variant are spread over up to this many tasks.
_SHARES_PER_VARIANT = 1024

# Odd multipliers that spread a position's bits and then mix them into a unit's hash.
_SPREAD = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def remove_repeated_lines(
    docs: DataFrame, unit_pattern: str = WORD, min_units: int = 8
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines_kept`` and ``n_lines_removed``.

    Text is split on line feeds, and each line is tokenized with ``unit_pattern``. A line is removed
    if it equals any earlier line, kept or not, or if both have at least ``min_units`` units and are
    one edit apart. Lines are ordered by id, nulls last, then by position. Among duplicate rows, one
    is treated as the first occurrence.

    Lines with no units are kept but not counted. No document is dropped, and null text stays null.
    The ``n_chars`` column is updated if present.
    Empty input produces empty output. Other columns pass through unless overwritten by a new one.
    """
    deduplicated = _deduplicate_packed_docs(docs, unit_pattern, min_units)
    counts = {name: col(name) for name in ("n_lines_kept", "n_lines_removed")}
    return unpack_rows(deduplicated, **_updated_text_columns(docs), **counts)


def deduplicate_lines(
    docs: DataFrame, unit_pattern: str = WORD, min_units: int = 8
) -> DataFrame:
    """Like ``remove_repeated_lines``, but omit counts and drop documents that lose every line."""
    deduplicated = _deduplicate_packed_docs(docs, unit_pattern, min_units)
    return unpack_rows(
        deduplicated.filter("n_lines_kept > 0 OR n_lines_removed = 0"),
        **_updated_text_columns(docs),
    )


def find_near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each line that is one edit from a line with a smaller ``place``.

    ``lines`` must have a unique ``place`` and a distinct ``units`` array in every row.
    """
    keys = _variant_keys(transform("units", lambda unit: xxhash64(unit)))
    variants = lines.select("place", posexplode(keys).alias("deleted", "variant"))
    candidates = _with_earlier_match(variants).filter("earlier < place")
    return (
        candidates.groupBy("place")
        .agg(F.max("earlier").alias("earlier"))
        .join(lines, "place")
        .join(lines.selectExpr("place AS earlier", "units AS earlier_units"), "earlier")
        .filter(is_one_edit_apart(col("units"), col("earlier_units")))
        .select("place")
    )


def is_one_edit_apart(first: Column, second: Column) -> Column:
    """Return whether the edit distance between two arrays is exactly 1."""

    def common_prefix_length(a: Column, b: Column) -> Column:
        return array_position(zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1

    n_matching = common_prefix_length(first, second) + common_prefix_length(
        reverse(first), reverse(second)
    )
    sizes = size(first), size(second)
    return (F.abs(sizes[0] - sizes[1]) <= 1) & (n_matching >= greatest(*sizes) - 1)


def _with_earlier_match(variants: DataFrame) -> DataFrame:
    """Add ``earlier``, the ``place`` of a match on ``variant``, preferring a preceding line.

    Lines with the same deleted position all match, so each is paired with its predecessor. This
    runs within salt buckets first, and then across only the first row of each bucket. The earliest
    of those falls back to the line equal to the variant (position 0), which can match any other.
    """
    place = col("place")
    deleted = col("deleted")
    earlier = col("earlier")
    salt = pmod(xxhash64(place), _SHARES_PER_VARIANT)
    salted_window = Window.partitionBy("variant", deleted, salt).orderBy(place)
    matched = variants.withColumn("earlier", lag(place).over(salted_window))

    variant_window = Window.partitionBy("variant", "apart").orderBy(deleted, place)
    unbounded_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_row = lag(struct(deleted, place)).over(variant_window)
    first_row = F.first(struct(deleted, place)).over(unbounded_window)
    fallback_match = (
        when(deleted == 0, F.min(place).over(unbounded_window))
        .when(previous_row["deleted"] == deleted, previous_row["place"])
        .when(first_row["deleted"] == 0, first_row["place"])
    )
    partially_salted = matched.withColumn("apart", when(earlier.isNotNull(), salt))
    return partially_salted.withColumn("earlier", coalesce(earlier, fallback_match))


def _deduplicate_packed_docs(
    docs: DataFrame, unit_pattern: str, min_units: int
) -> DataFrame:
    """Return packed documents with their deduplicated ``text`` and line counts."""
    if min_units < 2:
        raise ValueError("near repeats need lines of at least two units")
    packed = pack_with_copy_number(docs)
    text = col("doc.text").cast("string")
    originals = packed.filter("copy = 1")
    rows = originals.select("key", text.alias("text"))
    with freeing_shuffles(docs.sparkSession):
        distinct_lines = materialize(_first_occurrences(rows, unit_pattern, min_units))
        candidates = materialize(
            _find_candidate_lines(rows, distinct_lines, unit_pattern)
        )
    near_duplicates = find_near_duplicate_lines(candidates).selectExpr(
        "place", "true AS is_near"
    )
    kept_line_numbers = expr(
        "array_except(collect_list(place.number), collect_list(IF(is_near, place.number, NULL)))"
    )
    kept_by_doc = _aggregate_by_document(
        distinct_lines.selectExpr("place", "false AS is_near").union(near_duplicates),
        kept_line_numbers,
    )

    # Duplicate rows contain only duplicate lines, so they can skip the join.
    return (
        originals.join(kept_by_doc, "key", "left")
        .unionByName(packed.filter("copy > 1"), allowMissingColumns=True)
        .select(
            "doc",
            inline(_rewrite_text(text, coalesce("numbers", array()), unit_pattern)),
        )
    )


def _updated_text_columns(docs: DataFrame) -> dict[str, Column]:
    length_column = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return {"text": col("text")} | length_column


def _first_occurrences(rows: DataFrame, unit_pattern: str, min_units: int) -> DataFrame:
    """Return the earliest ``place`` of each distinct line and the hashes of its ``halves``."""
    units = col("units")
    # The second length covers near duplicates that are one unit shorter.
    half_lengths = [
        expr(f"int((size(units) - {n_deleted}) DIV 2)") for n_deleted in (0, 1)
    ]
    prefix_hashes = [xxhash64(lit("head"), F.slice(units, 1, n)) for n in half_lengths]
    suffix_hashes = [
        xxhash64(lit("tail"), F.slice(units, size(units) - n + 1, n))
        for n in half_lengths
    ]
    half_hashes = when(
        size(units) >= min_units, array_distinct(array(*prefix_hashes, *suffix_hashes))
    )
    return (
        rows.select("key", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(col("line").rlike(unit_pattern))
        .select(_line_position(), words(col("line"), unit_pattern).alias("units"))
        .select(
            "place",
            half_hashes.alias("halves"),
            xxhash64(lit("high"), units).alias("high"),
            xxhash64(lit("low"), units).alias("low"),
        )
        .groupBy("high", "low")
        .agg(F.min("place").alias("place"), F.first("halves").alias("halves"))
        .select("place", "halves")
    )


def _find_candidate_lines(
    rows: DataFrame, distinct_lines: DataFrame, unit_pattern: str
) -> DataFrame:
    """Return the ``place`` and ``units`` of distinct lines that may have a near duplicate."""
    half_hashes = distinct_lines.select("place", explode("halves").alias("half"))
    shared_hashes = with_group_aggregates(
        half_hashes, ["half"], "place", {"n": "count(*)"}, having="n > 1"
    )
    candidate_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            "numbers", lambda n: struct(n.alias("number"), lines[n].alias("line"))
        ),
    )
    return (
        rows.join(
            _aggregate_by_document(shared_hashes, collect_set("place.number")), "key"
        )
        .select("key", inline(candidate_lines))
        .select(_line_position(), words(col("line"), unit_pattern).alias("units"))
    )


def _line_position() -> Column:
    return struct("key.id", "key.content", "number").alias("place")


def _aggregate_by_document(lines: DataFrame, agg_expr: Column) -> DataFrame:
    """Group lines by document ``key`` and compute ``agg_expr`` as the ``numbers`` column."""
    key = struct("place.id", "place.content").alias("key")
    return lines.groupBy(key).agg(agg_expr.alias("numbers"))


def _rewrite_text(text: Column, kept: Column, unit_pattern: str) -> Column:
    """Filter text to ``kept`` and blank lines. Return it with line counts in a one-struct array."""

    def build_result(lines: Column, blank_indices: Column) -> Column:
        output_lines = transform(
            sort_array(concat(kept, blank_indices)), lambda n: lines[n]
        )
        n_removed = coalesce(
            array_size(lines) - array_size(blank_indices) - size(kept), lit(0)
        )
        return struct(
            array_join(output_lines, "\n").alias("text"),
            size(kept).cast("long").alias("n_lines_kept"),
            n_removed.cast("long").alias("n_lines_removed"),
        )

    def filter_lines(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, n: when(~line.rlike(unit_pattern), n))
        )
        return let(blank_indices, lambda indices: build_result(lines, indices))

    return transform(array(split(text, "\n")), filter_lines)


def _variant_keys(unit_hashes: Column) -> Column:
    """Return a line's hash key, followed by the key of each single-unit deletion in order.

    A key is the sum of the unit hashes, each mixed with its position. A deletion shifts later units
    left by one position, so prefix sums give all keys in time linear in the line length.
    """

    def compute_prefix_sums(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        mixed = hashes + positions.astype(np.uint64) * np.uint64(_SPREAD)
        for multiplier in _MIXERS:
            mixed = (mixed ^ (mixed >> 30)) * np.uint64(multiplier)
        return np.cumsum(np.insert(mixed ^ (mixed >> 31), 0, 0))

    def compute_keys(lines: pa.Array) -> pa.Array:
        hashes = lines.flatten().to_numpy().view(np.uint64)
        sizes = lines.value_lengths().to_numpy()
        offsets = ragged.offsets_from_sizes(sizes)
        starts = np.repeat(offsets[:-1], sizes)
        ends = np.repeat(offsets[1:], sizes)
        positions = np.arange(len(hashes)) - starts
        sums = compute_prefix_sums(hashes, positions + 1)
        shifted_sums = compute_prefix_sums(hashes, positions)
        deletion_keys = sums[:-1] - sums[starts] + shifted_sums[ends] - shifted_sums[1:]
        keys = np.insert(deletion_keys, offsets[:-1], np.diff(sums[offsets]))
        return ragged.list_array(
            keys.view(np.int64), ragged.offsets_from_sizes(sizes + 1)
        )

    @arrow_udf("array<long>")
    def variant_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute_keys(batch[row_slice])
            for batch in batches
            for row_slice in ragged.slices(batch)
        )

    return variant_keys(unit_hashes)
