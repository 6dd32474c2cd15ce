"""Shuffle rows uniformly at random into shards of exact sizes, without a global sort.

Input rows are hashed into blocks, and each shard consists of fixed-size pieces. A communication
matrix gives the number of rows each block sends to each piece. It is sampled from the
hypergeometric distribution induced by a uniform permutation. Permuting each block, exchanging rows
by the matrix and permuting each piece then makes every permutation equally likely (Gustedt,
"Efficient sampling of random permutations", 2008).

Only ids are permuted; the documents are shuffled once, to join them to their positions. There are
about n**(1/3) blocks and pieces for n rows, so no task holds more than about n**(2/3) ids. All
randomness comes from seeded hashes, so the result is independent of partitioning and retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from staycast.functions.sql import literals
from staycast.llm.documents import let, pack_rows, unpack_rows
from staycast.llm.repeated_rows import has_duplicate_ids, with_copy_number
from staycast.sources.files import write_parquet


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based position within the shard.

    Shard sizes differ by at most one row, with the larger shards first. Text is ignored, so
    duplicates are distributed like any other rows. Rows with null or duplicate ids get distinct
    positions. Empty input gives empty output. Other columns are preserved unless an added column
    has the same name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = _pack_with_unique_key(docs)
    n_rows = docs.count()
    n_blocks = 2 ** math.ceil(n_rows.bit_length() / 3)
    n_pieces = n_shards * math.ceil(n_blocks / n_shards)

    block_id = pmod(_seeded_hash(seed, "block", "id", "copy"), n_blocks).cast("int")
    ids = packed.select("id", "copy", block_id.alias("block"))
    block_sizes = dict(ids.groupBy("block").count().collect())
    matrix = communication_matrix(
        docs.sparkSession,
        [block_sizes.get(block, 0) for block in range(n_blocks)],
        [len(range(piece, n_rows, n_pieces)) for piece in range(n_pieces)],
        seed,
    )

    # "ticket" is the row's global position. Piece p gets positions p, p + n_pieces, ... and
    # position t belongs to shard t % n_shards.
    positions = (
        ids.withColumn("turn", _random_rank(seed, "block"))
        .join(_expand_row_assignments(matrix), ["block", "turn"])
        .withColumn("ticket", _random_rank(seed, "piece") * n_pieces + col("piece"))
        .select("id", "copy", "ticket")
    )
    return unpack_rows(
        packed.join(positions, ["id", "copy"]),
        shard=(col("ticket") % n_shards).cast("int"),
        slot=expr(f"ticket DIV {n_shards}"),
    )


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write shuffled rows under ``shard=S/run=R``, one file per slot range, sorted by slot."""
    runs = sharded.withColumn("run", expr(f"slot DIV {rows_per_file}"))
    ordered = runs.repartition("shard", "run").sortWithinPartitions(
        "shard", "run", "slot"
    )
    return write_parquet(ordered, path, partition_by=["shard", "run"])


def communication_matrix(
    spark: SparkSession, block_sizes: list[int], piece_sizes: list[int], seed: int
) -> DataFrame:
    """Sample ``counts``, the number of rows that each ``block`` sends to each piece.

    All blocks start in one range that holds every position. Each level bisects the ranges, sampling
    the left half's counts from its parent's, so the number of blocks must be a power of two.
    """
    offsets = expr(
        f"CAST(array({literals(accumulate(block_sizes, initial=0))}) AS array<long>)"
    )
    capacities = expr(f"CAST(array({literals(piece_sizes)}) AS array<long>)")
    matrix = spark.range(1, numPartitions=1).select(
        lit(0).alias("block"), capacities.alias("counts")
    )
    block, half = col("block"), len(block_sizes) // 2
    while half:
        start, middle, end = (offsets[block + n * half] for n in range(3))
        split_seed = _seeded_hash(seed, f"matrix {half}", "block")
        left_counts = _sample_multivariate_hypergeometric(
            col("counts"), end - start, middle - start, split_seed
        )
        right_counts = zip_with(
            "counts", "drawn", lambda total, sampled: total - sampled
        )
        matrix = (
            matrix.repartition("block")
            .withColumn("drawn", left_counts)
            .select(
                "block",
                posexplode(array("drawn", right_counts)).alias("side", "counts"),
            )
            .select((block + col("side") * half).alias("block"), "counts")
        )
        half //= 2
    return matrix


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in ``draws`` from ``total`` items that include ``successes``.

    Uses weighted reservoir sampling over the outcomes: each replaces the current sample with its
    share of the cumulative probability. This needs only ratios of consecutive probabilities, so
    large counts do not overflow. The truncated tails have mass under 1e-20, below the resolution
    of a random double.
    """
    mean = draws * (successes / greatest(total, lit(1)))
    margin = 10 * sqrt(mean) + 40
    lower_bound = greatest(lit(0), successes + draws - total, floor(mean - margin))
    upper_bound = least(successes, draws, ceil(mean + margin))

    def update_sample(acc: Column, k: Column) -> Column:
        ratio = (
            k / (successes - k + 1) * (total - successes - draws + k) / (draws - k + 1)
        )
        cumulative_weight = 1 + acc["seen"] * ratio
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / 2**53
        sample = when(uniform * cumulative_weight < 1, k).otherwise(acc["pick"])
        return struct(cumulative_weight.alias("seen"), sample.alias("pick"))

    initial = struct(lit(0.0).alias("seen"), lower_bound.alias("pick"))
    return aggregate(sequence(lower_bound, upper_bound), initial, update_sample)["pick"]


def _pack_with_unique_key(docs: DataFrame) -> DataFrame:
    """Pack the rows with a unique (``id``, ``copy``) key, using ``doc_id`` when it is unique."""
    if not has_duplicate_ids(docs):
        return pack_rows(docs, id=struct("doc_id"), copy=lit(1))
    return with_copy_number(
        pack_rows(docs).withColumn("id", xxhash64(to_json("doc"))), "id"
    )


def _sample_multivariate_hypergeometric(
    category_sizes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the count per category among ``draws`` items taken without replacement."""

    def sample_category(acc: Column, size: Column) -> Column:
        population = acc["total"]
        draws_left = acc["draws"]
        counts = acc["taken"]
        sample = sample_hypergeometric(
            population, size, draws_left, xxhash64(seed, F.size(counts))
        )
        return let(
            sample,
            lambda n: make_state(
                population - size, draws_left - n, array_append(counts, n)
            ),
        )

    def make_state(population: Column, draws_left: Column, counts: Column) -> Column:
        return struct(
            population.alias("total"), draws_left.alias("draws"), counts.alias("taken")
        )

    initial = make_state(total, draws, array().cast("array<long>"))
    return aggregate(category_sizes, initial, sample_category)["taken"]


def _expand_row_assignments(matrix: DataFrame) -> DataFrame:
    """Map each ``block`` and row number (``turn``) to its destination ``piece``."""
    cells = matrix.select("block", posexplode("counts").alias("piece", "n")).filter(
        "n > 0"
    )
    running_total = F.sum("n").over(Window.partitionBy("block").orderBy("piece"))
    row_numbers = explode(expr("sequence(sent - n, sent - 1)")).alias("turn")
    # Force a sort-merge join: Spark sizes this table from its one-row source and would broadcast it.
    return (
        cells.withColumn("sent", running_total)
        .select("block", "piece", row_numbers)
        .hint("merge")
    )


def _random_rank(seed: int, group_col: str) -> Column:
    """Return a 0-based row number within each group, in seeded random order."""
    sort_key = _seeded_hash(seed, f"order in {group_col}", "id", "copy")
    window = Window.partitionBy(group_col).orderBy(sort_key, "id", "copy")
    return row_number().over(window).cast("long") - 1


def _seeded_hash(seed: int, namespace: str, *columns: str) -> Column:
    return xxhash64(lit(f"{seed} {namespace}"), *columns)
