"""Seeded splits and samples of exact size.

Each row gets a 64-bit random key from a hash of its content, so results do not depend on input
order or partitioning and are deterministic across task retries. Duplicate rows are numbered first
so that each gets an independent key.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, shiftright

from staycast.functions.sql import literal, quote
from staycast.operators.features import preprocess
from staycast.schema import DEFAULT_SEED, USAGE_FEATURES
from staycast.sources.scratch import materialize

SAMPLE_SIZE = 1_000

# A row with more duplicates than this is expanded across multiple tasks.
COPIES_PER_TASK = 10_000

# For samples up to this size, the user ids are broadcast to filter the calls.
MAX_BROADCAST_IDS = 1_000_000

# Each search pass resolves this many bits of a split boundary and collects 2 ** 12 counts for it.
_BITS_PER_PASS = 12

# Sums of doubles can differ in their last bit from one run to the next, so they are not hashed.
# They are determined by the user id, which is hashed.
_HASH_EXCLUDED_COLUMNS = {
    name.lower() for name in USAGE_FEATURES if name.endswith("_Mins")
}


class SplitResult(NamedTuple):
    """Rows with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    sizes: dict[str, int]


def holdout_split_with_counts(
    df: DataFrame, percent: int = 20, seed: int = DEFAULT_SEED
) -> SplitResult:
    """Add ``split``: ``validation`` for ``percent`` of the rows, rounded up, else ``train``."""
    return _assign_splits(
        df, ["validation", "train"], lambda n: [(n * percent + 99) // 100], seed
    )


def holdout_split(
    df: DataFrame, percent: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the rows of ``holdout_split_with_counts`` without the split sizes."""
    return holdout_split_with_counts(df, percent, seed).rows


def three_way_split(
    df: DataFrame,
    cumulative_fractions: tuple[float, float] = (0.7, 0.9),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: randomly assign rows to train, validation and test by cumulative fraction."""
    split_names = ["train", "validation", "test"]
    return _assign_splits(
        df,
        split_names,
        lambda n: [int(fraction * n) for fraction in cumulative_fractions],
        seed,
    ).rows


def with_fold(df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a 0-based ``fold``. All rows of a user share a fold to prevent train/test leakage."""
    return df.withColumn(
        "fold", expr(f"int(pmod(xxhash64({seed}L, user_id), {n_folds}))")
    )


def sample_rows(
    df: DataFrame, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer."""
    split = _assign_splits(df, ["drawn", "left out"], lambda n: [min(size, n)], seed)
    return split.rows.filter("split = 'drawn'").drop("split")


def sample_preprocessed(
    subscribers: DataFrame,
    calls: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample subscribers and compute their full usage. Only their calls are aggregated."""
    sampled_subscribers = sample_rows(subscribers, size, seed)
    user_ids = sampled_subscribers.select("user_id")
    matching_calls = calls.join(
        broadcast(user_ids) if size <= MAX_BROADCAST_IDS else user_ids,
        "user_id",
        "left_semi",
    )
    return preprocess(sampled_subscribers, matching_calls)


def _assign_splits(
    df: DataFrame,
    split_names: Sequence[str],
    get_end_ranks: Callable[[int], list[int]],
    seed: int,
) -> SplitResult:
    """Assign each row to one of ``split_names`` by its random key.

    ``get_end_ranks`` maps the row count to the end rank of every split but the last. To avoid a
    global sort, the key bounds at those ranks are searched for and each row is compared to them.
    The input is computed once, and the result is cheap to read again.
    """
    counts_df = materialize(_count_copies(df, seed))
    n_rows, max_copies = (
        counts_df.agg(F.sum("_copies"), F.max("_copies")).fillna(0).first()
    )
    keyed_df = _expand_with_random_keys(counts_df, max_copies)
    ranks = get_end_ranks(n_rows)
    bounds = _bounds_at_ranks(keyed_df.select("_draw"), ranks)
    cases = " ".join(
        f"WHEN _draw <= {bound} THEN {literal(name)}"
        for bound, name in zip(bounds, split_names)
    )
    split_expr = f"CASE {cases} ELSE {literal(split_names[-1])} END"
    sizes = (end - start for start, end in pairwise([0, *ranks, n_rows]))
    split_df = keyed_df.selectExpr("* EXCEPT (_draw)", f"{split_expr} AS split")
    return SplitResult(split_df, dict(zip(split_names, sizes, strict=True)))


def _bounds_at_ranks(keys_df: DataFrame, ranks: Sequence[int]) -> list[int]:
    """For each rank k, find a bound with exactly k random keys less than or equal to it.

    Uses radix selection: each pass buckets the keys by their leading bits, and the next refines
    only the buckets containing a target rank, until every rank is at the end of a bucket. A
    trillion rows take four passes.
    """

    def count_by_bucket(df: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(df.groupBy(shiftright("_draw", shift)).count().collect())

    shift = 64 - _BITS_PER_PASS
    bucket_counts = count_by_bucket(keys_df, shift)
    # Search state per rank: the number of keys remaining and the current bound.
    search_states = [(rank, -(2**63) - 1) for rank in ranks]
    while True:
        unresolved_buckets = set()
        for i, (remaining, bound) in enumerate(search_states):
            for bucket, n in bucket_counts:
                if remaining == 0 or bucket << shift <= bound:
                    continue
                if n > remaining:
                    unresolved_buckets.add(bucket)
                    break
                remaining, bound = remaining - n, ((bucket + 1) << shift) - 1
            search_states[i] = remaining, bound
        if not unresolved_buckets:
            return [bound for _, bound in search_states]
        if shift == 0:
            raise ValueError(
                "two rows at a cut drew the same number; choose another seed"
            )
        candidates_df = keys_df.filter(
            shiftright("_draw", shift).isin(unresolved_buckets)
        )
        shift = max(shift - _BITS_PER_PASS, 0)
        bucket_counts = count_by_bucket(candidates_df, shift)


def _count_copies(df: DataFrame, seed: int) -> DataFrame:
    """Deduplicate rows, adding each row's occurrence count ``_copies`` and a seeded ``_hash``."""
    hash_cols = [
        quote(name) for name in df.columns if name.lower() not in _HASH_EXCLUDED_COLUMNS
    ]
    # The hash skips nulls; without the mask, (1, null) and (null, 1) would collide.
    null_mask = "array(" + ", ".join(f"{name} IS NULL" for name in hash_cols) + ")"
    return (
        df.groupBy(*map(quote, df.columns))
        .agg(count("*").alias("_copies"))
        .selectExpr(
            "*", f"xxhash64({seed}L, {', '.join(hash_cols)}, {null_mask}) AS _hash"
        )
    )


def _expand_with_random_keys(counts_df: DataFrame, max_copies: int) -> DataFrame:
    """Expand each distinct row into ``_copies`` rows, each with its own random key ``_draw``."""
    chunks_df = counts_df.filter(f"_copies <= {COPIES_PER_TASK}").selectExpr(
        "*", "1L AS _first"
    )
    if max_copies > COPIES_PER_TASK:
        chunks_df = chunks_df.union(
            counts_df.filter(f"_copies > {COPIES_PER_TASK}")
            .selectExpr(
                "*", f"explode(sequence(1L, _copies, {COPIES_PER_TASK}L)) AS _first"
            )
            .repartition(
                counts_df.sparkSession.sparkContext.defaultParallelism,
                "_hash",
                "_first",
            )
        )
    copy_index_expr = (
        f"explode(sequence(_first, least(_first + {COPIES_PER_TASK - 1}, _copies)))"
    )
    return chunks_df.selectExpr("*", f"{copy_index_expr} AS _copy").selectExpr(
        "* EXCEPT (_copies, _hash, _first, _copy)", "xxhash64(_hash, _copy) AS _draw"
    )
