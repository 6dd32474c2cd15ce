"""Temperature-based source mixing, implemented with Spark SQL functions.

A source with a fraction p of the tokens gets a weight proportional to p**exponent. An exponent of 1
preserves the original distribution, while 0 weights all sources equally and upsamples small ones
the most. The exponent is found by bisection. Each source then fills its quota of the token budget:
its documents are hashed into blocks, and each epoch reads the blocks in a new random order.

Running totals are computed across a source's blocks and within each block, never over all rows of a
source, and use only ids and counts. Documents are shuffled once. Results are deterministic for a
given seed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)

from staycast.llm.documents import WORD, pack_rows, row_key, unpack_rows, sanitized_text
from staycast.sources.scratch import materialize

BLOCKS_PER_SOURCE = 1024

# Each pass over the sources evaluates all midpoints of several bisection steps at once.
_HALVINGS_PER_PASS = 7
_PASSES = 3


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a source mix.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform
    weights; the distribution is flattened only enough to reach it. ``max_epochs`` caps the number
    of passes over any source and takes precedence. ``budget`` is the number of tokens to sample
    and defaults to the corpus total.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(f"{self} is out of range")


def mix(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a row for each time a document is sampled, with ``weight``, ``epoch``, ``progress``.

    ``weight`` is the weight of the document's ``source``. ``progress`` runs from 0 to 1 within each
    source, so reading in that order maintains the mix throughout. A source's token count is within
    half a document of its quota, and its documents' sample counts differ by at most one.

    ``tokens`` is the document size, by default its word count, and is returned as ``n_tokens``.
    Documents without tokens are never sampled. A null source is treated as a regular source.
    Duplicate rows are sampled together, and all count towards the quota.
    Empty input produces empty output. Other columns pass through unless overwritten by a new one.
    """
    token_count = (
        regexp_count(sanitized_text(), lit(WORD)) if tokens is None else tokens
    ).cast("long")
    packed = pack_rows(
        docs, source=struct("source"), id=row_key(), size=greatest(token_count, lit(0))
    )
    doc_sizes = materialize(
        packed.groupBy("source", "id")
        .agg(F.sum("size").alias("n_tokens"), F.max("size").alias("own_tokens"))
        .filter("n_tokens > 0")
        .withColumn("block", pmod(xxhash64(lit(seed), "id"), BLOCKS_PER_SOURCE))
    )
    weights = compute_source_weights(doc_sizes, target)

    block_window = Window.partitionBy("source", "block").orderBy(
        xxhash64("id", lit(seed)), "id"
    )
    midpoint = col("block_start") + col("reached") - col("n_tokens") / 2
    samples = (
        doc_sizes.withColumn("reached", F.sum("n_tokens").over(block_window))
        .join(_visits(doc_sizes, weights, seed), ["source", "block"])
        .filter(midpoint < col("quota"))
        .withColumn("progress", midpoint / col("quota"))
    )
    new_columns = {name: col(name) for name in ("weight", "epoch", "progress")}
    return unpack_rows(
        packed.join(samples, ["source", "id"]),
        n_tokens=col("own_tokens"),
        **new_columns,
    )


def compute_source_weights(
    token_counts: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute per-source ``source_tokens``, ``weight`` and ``quota``, and the shared ``exponent``.

    ``token_counts`` has ``source`` and ``n_tokens``. Sources without tokens are excluded. Raises
    ``ValueError`` if no weights could fill the token budget within ``max_epochs``.
    """
    sources = materialize(
        token_counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"))
        .filter("source_tokens > 0")
    )
    total_tokens = sources.agg(F.sum("source_tokens")).first()[0] or 0
    budget = total_tokens if target.budget is None else target.budget
    if total_tokens and budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens} tokens cannot fill {budget} in {target.max_epochs} epochs"
        )
    exponent, norm = (
        _bisect_exponent(sources, target, budget) if total_tokens else (1.0, 1.0)
    )
    weight = F.pow("source_tokens", exponent) / norm
    quota = least(
        F.round(weight * budget), col("source_tokens") * float(target.max_epochs)
    )
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota.cast("long")}
    )


def _bisect_exponent(
    sources: DataFrame, target: MixTarget, budget: int
) -> tuple[float, float]:
    """Return the exponent that meets ``target`` and the normalization constant for its weights.

    Entropy and upsampling both decrease as the exponent increases, so the search moves higher while
    the entropy target is still met or a source exceeds ``max_epochs``.
    """
    low, high, n_steps = 0.0, 1.0, 2**_HALVINGS_PER_PASS
    for _ in range(_PASSES):
        exponents = transform(
            sequence(lit(0), lit(n_steps)),
            lambda step: low + (high - low) * step / n_steps,
        )
        trials = sorted(
            _evaluate_exponents(sources, exponents, target, budget).collect()
        )
        upper = next(
            (t for t in trials if not (t.flat_enough or t.repeats_too_much)), trials[-1]
        )
        lower = trials[max(trials.index(upper) - 1, 0)]
        low, high = lower.exponent, upper.exponent
    best = upper if upper.flat_enough or lower.repeats_too_much else lower
    return best.exponent, best.norm


def _evaluate_exponents(
    sources: DataFrame, exponents: Column, target: MixTarget, budget: int
) -> DataFrame:
    """Check the weights for each exponent against the entropy target and the epoch limit."""
    source_tokens = col("source_tokens")
    exponent = col("exponent")
    raw_weight = F.pow(source_tokens, exponent)
    norm = F.sum(raw_weight)
    entropy = log(norm) - F.sum(raw_weight * log(raw_weight)) / norm
    required_epochs = F.max(raw_weight / source_tokens) * budget / norm
    return (
        sources.select(source_tokens, explode(exponents).alias("exponent"))
        .groupBy(exponent)
        .agg(
            norm.alias("norm"),
            (entropy >= target.entropy * log(count("*"))).alias("flat_enough"),
            (required_epochs > target.max_epochs).alias("repeats_too_much"),
        )
    )


def _visits(doc_sizes: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) that starts within its source's quota, with its token offset."""
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    epoch_offset = col("epoch") * col("source_tokens")
    block_offset = F.sum("block_tokens").over(epoch_window) - col("block_tokens")
    return (
        doc_sizes.groupBy("source", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(weights, "source")
        .withColumn("epoch", explode(expr("sequence(0, int(quota DIV source_tokens))")))
        .withColumn("block_start", epoch_offset + block_offset)
        .filter("block_start < quota")
        .select("source", "block", "epoch", "block_start", "weight", "quota")
    )
