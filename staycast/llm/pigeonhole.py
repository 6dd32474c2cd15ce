"""Find 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

Split the bits into m partitions with thresholds of at least -1 that sum to k - m + 1. Two
fingerprints within k bits then differ in some partition by no more than its threshold (Qin et al.,
"GPH: similarity search in Hamming space", 2018). Correlated bits are grouped, and each fingerprint
is allocated thresholds by dynamic programming to avoid the partitions with the most expected
candidates. It probes the values within those thresholds, and candidates are verified.

Estimates affect only performance: no edge is lost if they are wrong. Oversized buckets are never
self-joined. Fingerprints that belong to or probe one are connected through their Hamming midpoints
instead, which costs a fixed number of rows per fingerprint.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, expr, when

from staycast.functions.sql import literals
from staycast.operators.joins import salted_join, with_group_aggregates
from staycast.sources.scratch import materialize

BITS = 64

# Buckets with more fingerprints than this are oversized and excluded from the self-join.
MAX_BUCKET = 128

# The cost of verifying a candidate, relative to shuffling one probe row.
CANDIDATE_COST = 0.25

# Maximum width of a subpartition (strip). Each has an exact histogram and is assumed independent.
_STRIP_BITS = 11


@dataclass(frozen=True)
class BitPartition:
    """Bit positions split into subpartitions (``strips``), with a value histogram for each."""

    strips: list[np.ndarray]
    counts: list[np.ndarray]

    @property
    def positions(self) -> list[int]:
        """The bit positions of all subpartitions."""
        return np.concatenate(self.strips).tolist()

    def costs(self, bits: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate the cost of thresholds -1 to ``max_distance`` for each row of ``bits``."""
        distances = range(max_distance + 1)
        total = self.counts[0].sum()
        expected = np.zeros((len(distances), len(bits)))
        expected[0] = total
        for subpart, counts in zip(self.strips, self.counts, strict=True):
            values, row_values = np.arange(len(counts))[:, None], _subpartition_values(
                bits, subpart
            )
            counts_by_distance = [
                counts[values ^ _bit_flip_masks(range(len(subpart)), d)].sum(1)
                for d in distances
            ]
            probs = np.array(counts_by_distance)[:, row_values] / total
            expected = np.array(
                [(expected[: d + 1] * probs[d::-1]).sum(0) for d in distances]
            )
        n_probes = np.array([[math.comb(len(self.positions), d)] for d in distances])
        return np.insert(
            np.cumsum(n_probes + CANDIDATE_COST * expected, axis=0), 0, 0, axis=0
        ).T


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Return enough pairs within ``max_distance`` bits to preserve the connected components.

    ``fingerprints`` must have distinct longs in ``fingerprint`` and is read three times. By default
    the number of bit partitions minimizes the estimated cost for the table's size.
    """
    cooccurrence = _aggregate_bit_counts(
        fingerprints, lambda bits: bits.T.astype(float) @ bits, BITS * BITS
    )
    n_rows = fingerprints.count()
    n_partitions = n_partitions or choose_partition_count(n_rows, max_distance)
    groups = group_correlated_bits(
        cooccurrence.reshape(BITS, BITS) / max(n_rows, 1), n_partitions
    )
    partitions = _build_partition_histograms(fingerprints, groups)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _visits(
                batch["fingerprint"].to_numpy(), partitions, max_distance
            )

    bucket_keys = ["part", "value"]
    schema = "fingerprint long, part int, value long, lives boolean, probes boolean"
    entries = materialize(fingerprints.mapInArrow(assign_buckets, schema))
    bucket_aggs = {"size": "count_if(lives)", "is_used": "any(probes) AND count(*) > 1"}
    candidates = materialize(
        with_group_aggregates(
            entries, bucket_keys, "fingerprint", bucket_aggs, "is_used AND size > 0"
        )
    )
    small_buckets = candidates.filter(col("size") <= MAX_BUCKET)
    members = small_buckets.filter("lives").select(
        *bucket_keys, col("fingerprint").alias("other")
    )
    verified = (
        salted_join(small_buckets.filter("probes"), members, bucket_keys, "fingerprint")
        .filter(
            f"other < fingerprint AND bit_count(fingerprint ^ other) <= {max_distance}"
        )
        .select("fingerprint", "other")
    )
    skewed = (
        candidates.filter(col("size") > MAX_BUCKET).select("fingerprint").distinct()
    )
    return verified.union(_find_edges_by_midpoints(skewed, max_distance))


def choose_partition_count(n_rows: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but yield fewer false positives in a large table.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        budgets = map(len, np.array_split(range(max_distance + 1), n_partitions))
        n_probes = sum(math.comb(width, d) for budget in budgets for d in range(budget))
        return n_partitions + n_probes * (1 + CANDIDATE_COST * n_rows / 2**width)

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, n_groups: int) -> list[list[int]]:
    """Split bit positions into groups of near-equal size, given pairwise co-occurrence rates.

    Each group starts with the unassigned bit most correlated with the other unassigned bits, then
    greedily adds the bit most correlated with its members.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, groups = list(range(BITS)), []
    for chunk in np.array_split(range(BITS), n_groups):
        group: list[int] = []
        while len(group) < len(chunk):
            group.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, group or unassigned)].sum(1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return each row's minimum-cost partition thresholds that still find every neighbour.

    ``costs[p][row, t + 1]`` is the cost of threshold t in partition p. A threshold t uses t + 1
    units of budget, and the units must sum to the largest possible threshold plus 1.
    """
    n_rows, n_options = costs[0].shape
    min_costs = np.full((n_rows, n_options), np.inf)
    min_costs[:, 0], choices = 0, []
    for part_costs in costs:
        totals = [
            part_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(n_options)
        ]
        choices.append(np.column_stack([total.argmin(1) for total in totals]))
        min_costs = np.column_stack([total.min(1) for total in totals])
    remaining = np.full(n_rows, n_options - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(n_rows), remaining])
        remaining = remaining - allocated[-1]
    return np.column_stack(allocated[::-1]) - 1


def _visits(
    fingerprints: np.ndarray, partitions: list[BitPartition], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's own bucket per partition (``lives``) and the buckets it probes."""
    bits = _unpack_bits(fingerprints)
    thresholds = allocate_thresholds(
        [part.costs(bits, max_distance) for part in partitions]
    )
    for part_id, part in enumerate(partitions):
        mask = np.bitwise_or.reduce(_bit_flip_masks(part.positions, 1))
        for distance in range(thresholds[:, part_id].max(initial=0) + 1):
            is_probe = thresholds[:, part_id] >= distance
            is_selected = is_probe | (distance == 0)
            selected = fingerprints[is_selected]
            for flip_mask in _bit_flip_masks(part.positions, distance):
                yield pa.record_batch(
                    {
                        "fingerprint": selected,
                        "part": np.full(len(selected), part_id, np.int32),
                        "value": (selected & mask) ^ flip_mask,
                        "lives": np.full(len(selected), distance == 0),
                        "probes": is_probe[is_selected],
                    }
                )


def _find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints near each midpoint to the smallest within half ``max_distance`` of it.

    Any two fingerprints within ``max_distance`` share such a midpoint, so they become connected.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = np.concatenate(
        [_bit_flip_masks(range(BITS), d) for d in range(outer_radius + 1)]
    ).tolist()
    flip_mask = explode(expr(f"CAST(array({literals(flip_masks)}) AS array<long>)"))
    min_fingerprint = F.min(when(bit_count("flip") <= inner_radius, col("fingerprint")))
    return (
        fingerprints.withColumn("flip", flip_mask)
        .withColumn(
            "other",
            min_fingerprint.over(Window.partitionBy(expr("fingerprint ^ flip"))),
        )
        .filter("other != fingerprint")
        .select("fingerprint", "other")
    )


def _build_partition_histograms(
    fingerprints: DataFrame, groups: list[list[int]]
) -> list[BitPartition]:
    subparts_by_group = [
        np.array_split(group, math.ceil(len(group) / _STRIP_BITS)) for group in groups
    ]
    all_subparts = [subpart for subparts in subparts_by_group for subpart in subparts]

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        subpart_values = [
            _subpartition_values(bits, subpart) for subpart in all_subparts
        ]
        return np.array(
            [np.bincount(values, minlength=2**_STRIP_BITS) for values in subpart_values]
        )

    totals = _aggregate_bit_counts(
        fingerprints, compute_histograms, len(all_subparts) * 2**_STRIP_BITS
    )
    counts = iter(totals.reshape(len(all_subparts), -1))
    return [
        BitPartition(subparts, [next(counts) for _ in subparts])
        for subparts in subparts_by_group
    ]


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bits and sum its ``size`` counts over the whole table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for batch in batches:
            counts += count_fn(_unpack_bits(batch["fingerprint"].to_numpy())).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = np.zeros(size)
    cell_totals = (
        fingerprints.mapInArrow(count_partition, "cell long, n double")
        .groupBy("cell")
        .sum("n")
    )
    for cell, total in cell_totals.collect():
        totals[cell] = total
    return totals


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> np.arange(BITS)) & 1


def _subpartition_values(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _bit_flip_masks(positions: range | list[int], n_bits: int) -> np.ndarray:
    """Return every signed 64-bit mask with exactly ``n_bits`` of the ``positions`` set."""
    masks = [
        sum(1 << bit for bit in subset) for subset in combinations(positions, n_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64)
