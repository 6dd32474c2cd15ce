"""Join and partitioning helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from staycast.functions.sql import named_columns, quote

# A salted key is spread across this many tasks, one per bit of a long. Adaptive query execution
# (AQE) can split each of those further.
N_SALTS = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise AQE splits a hot key in ``df``
    across many tasks, but only when both sides come directly from a shuffle. Plain equality would
    reuse the partitioning of the aggregate that built ``lookup_df`` and prevent this skew join
    optimization; null-safe equality hashes differently and keeps it available.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote(key)} <=> {quote(alias)}" for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Rows are salted by hashing ``salt_expr``, which should vary within a key. ``lookup_df`` rows are
    replicated only for the salts their key uses, so rare keys cost nothing extra.
    """
    salted = _with_salt(df, salt_expr)
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    aggregates: Mapping[str, str],
    having: str = "true",
) -> DataFrame:
    """Add the named group aggregates to each row, keeping only groups that satisfy ``having``.

    Unlike a window, this never shuffles a whole group to one task: rows are pre-aggregated map-side
    and the result is joined back, salted by ``salt_expr``. Rows with null keys are dropped.
    """
    salted = _with_salt(df, salt_expr)
    used_salts = (
        f"filter(sequence(0, {N_SALTS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    groups = (
        salted.groupBy(*keys)
        .agg(*named_columns(_salts="bit_or(shiftleft(1L, _salt))", **aggregates))
        .filter(having)
        .select(*keys, *aggregates, explode(expr(used_salts)).alias("_salt"))
    )
    return salted.join(groups, [*keys, "_salt"]).drop("_salt")


def ensure_parallelism(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work, if it has too few partitions.

    The check uses the partition count of the upstream scan ``source_df``, which defaults to ``df``,
    so a large table is never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df.repartition(n_cores) if n_partitions < n_cores else df


def _with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
    return df.withColumn("_salt", expr(f"int(pmod(xxhash64({salt_expr}), {N_SALTS}))"))
