"""Train gradient-boosted trees from histograms aggregated over cached blocks of examples.

Thresholds, splits and leaves follow the rules of MLlib's regression trees. MLlib keeps an object
per example and scans all its features at every level. Here an example takes about 20 bytes, and
only the smaller child of each split is aggregated; its sibling comes from histogram subtraction.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, concat, expr

from staycast.functions import blocks
from staycast.model import Leaf, Node, Split
from staycast.schema import FEATURES

MIN_ROWS_PER_LEAF = 20

# As in MLlib, candidate thresholds come from a sample of about this size. Split selection uses all rows.
_SAMPLE_SIZE = 10_000
_MAX_BINS = 32

_ROWS_PER_TASK = 1_000_000
_BATCHES_PER_BLOCK = 8

# Minimum chunks per task when repartitioning, so that one extra chunk causes little skew.
_PIECES_PER_TASK = 16

# Maximum nodes per histogram pass, and the task count above which executors merge the histograms.
_NODES_PER_PASS = 16
_TASKS_PER_SUM = 64

# A split gain below this threshold is just rounding error.
_LEAST_GAIN = np.finfo(np.float64).eps


def grow(
    examples: DataFrame,
    n_rows: int,
    learning_rates: Sequence[float],
    max_depth: int,
    seed: int,
    min_hessian: float | None = None,
) -> list[Node]:
    """Fit one tree per learning rate.

    ``examples`` must be materialized and have ``features``, ``label`` and an initial ``margin``.
    A leaf value is the learning rate times the mean negative gradient of the log loss. With
    ``min_hessian`` it is a Newton step: rows are weighted by their Hessian, so the bin thresholds
    are also recomputed for each tree.
    """
    array_col = concat(vector_to_array("features"), array("label", "margin"))
    sample_df = examples.sample(min(1.0, _SAMPLE_SIZE / n_rows), seed)
    sample_block = blocks.joined(
        _as_blocks(sample_df.select(array_col), n_rows).collect()
    )
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * -(-n_rows // (n_cores * _ROWS_PER_TASK))
    block_rdd = _as_blocks(examples.select(array_col), n_rows, n_tasks)
    block_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees, roots, thresholds = [], [], None
    try:
        # Rebinning also updates the margins, so each pass only has to apply a few recent trees.
        for rate_batch in batched(learning_rates, 10 if min_hessian is None else 1):
            if thresholds is None or min_hessian is not None:
                columns, label, margin = blocks.update_margins(sample_block, trees)
                _, weight = blocks.compute_derivatives(label, margin, min_hessian)
                thresholds = [
                    _compute_bin_thresholds(column, weight) for column in columns
                ]
            new_trees = _add_trees(
                block_rdd, trees, thresholds, rate_batch, max_depth, min_hessian
            )
            trees = [*trees, *(tree for tree, _ in new_trees)]
            roots += [_as_nodes(*tree, covers) for tree, covers in new_trees]
    finally:
        block_rdd.unpersist()
    return roots


def _as_blocks(df: DataFrame, n_rows: int, max_tasks: int | None = None) -> RDD:
    """Convert a DataFrame with one array of features, label and margin per row to an RDD of blocks.

    Each partition is packed locally. If there are more than ``max_tasks``, they are redistributed
    round-robin in small chunks, because coalescing whole partitions can double a task's load.
    """
    n_cols = len(FEATURES) + 2
    n_partitions = df.rdd.getNumPartitions()
    n_tasks = min(n_partitions, max_tasks or n_partitions)
    chunk_size = (
        -(-n_rows // (n_tasks * _PIECES_PER_TASK)) if n_tasks < n_partitions else n_rows
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in filter(len, batches):
            rows = batch[0].flatten().to_numpy(zero_copy_only=False).reshape(-1, n_cols)
            yield from np.array_split(rows, -(-len(rows) // chunk_size))

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_idx, rows in enumerate(
            split_batches(batches), partition_id * n_tasks // n_partitions
        ):
            block = pickle.dumps(blocks.from_matrix(np.asfortranarray(rows)))
            yield pa.record_batch(
                {"origin": [partition_id], "turn": [chunk_idx], "block": [block]}
            )

    def merge_blocks(rows: Iterator[Row]) -> Iterator[tuple]:
        small_blocks = (pickle.loads(row.block) for row in rows)
        return map(blocks.joined, batched(small_blocks, _BATCHES_PER_BLOCK))

    serialized = df.mapInArrow(serialize_blocks, "origin long, turn long, block binary")
    if n_tasks < n_partitions:
        repartitioned = serialized.repartitionById(
            n_tasks, expr(f"int(turn % {n_tasks})")
        )
        # Sort so that floating-point sums are deterministic across runs and retries.
        serialized = repartitioned.sortWithinPartitions("origin", "turn")
    return serialized.rdd.mapPartitions(merge_blocks)


def _compute_bin_thresholds(
    column: np.ndarray, weight: np.ndarray | None
) -> list[float]:
    """Return midpoints between a feature's values that split it into bins of roughly equal weight."""
    values, inverse = np.unique(column.astype(np.float64), return_inverse=True)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    n_bins = min(_MAX_BINS, len(column))
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse, weight).cumsum().tolist()
    target = stride = cumulative_weights[-1] / n_bins
    thresholds = []
    for midpoint, before, after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(before - target) < abs(after - target):
            thresholds.append(midpoint)
            target += stride
    return thresholds


def _allocate_bit_fields(
    thresholds: Sequence[Sequence[float]],
) -> list[tuple[int, int, int]]:
    """Assign each feature's bin index a (byte, shift, width) bit field using first-fit packing."""
    used_bits, bit_fields = [0] * len(thresholds), []
    for bits in (len(edges).bit_length() for edges in thresholds):
        byte = next(i for i, used in enumerate(used_bits) if used + bits <= 8)
        bit_fields.append((byte, used_bits[byte], bits))
        used_bits[byte] += bits
    return bit_fields


def _add_trees(
    block_rdd: RDD,
    previous_trees: Sequence[tuple],
    thresholds: Sequence[Sequence[float]],
    learning_rates: Sequence[float],
    max_depth: int,
    min_hessian: float | None,
) -> list[tuple]:
    """Bin the blocks once and fit a tree per learning rate. Return (tree, node row counts) pairs."""
    bit_fields = _allocate_bit_fields(thresholds)
    new_trees = []
    updated_rdd = block_rdd.map(
        lambda block: blocks.update_margins(block, previous_trees)
    )
    binned_rdd = updated_rdd.map(
        lambda block: blocks.bin_features(block, thresholds, bit_fields)
    )
    reduce_depth = 1 if binned_rdd.getNumPartitions() <= _TASKS_PER_SUM else 3

    def build_histograms(splits: Sequence[tuple], nodes: Sequence[int]) -> np.ndarray:
        args = bit_fields, [tree for tree, _ in new_trees], splits, nodes, min_hessian
        return binned_rdd.map(
            lambda block: blocks.build_histogram(block, *args)
        ).treeReduce(add, reduce_depth)

    # For each feature, a mask of the byte values that fall to the left of each threshold.
    sides = [
        (
            byte,
            1.0
            * ((np.arange(256)[:, None] >> shift) % 2**bits <= np.arange(len(edges))),
        )
        for (byte, shift, bits), edges in zip(bit_fields, thresholds)
    ]
    tests = [
        (feature_idx, *cut)
        for feature_idx, edges in enumerate(thresholds)
        for cut in enumerate(edges)
    ]
    binned_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        for learning_rate in learning_rates:
            splits, totals = _grow_tree(
                build_histograms, partial(_best_split, sides, tests), max_depth
            )
            covers, weights, gradients = np.transpose(totals)
            new_trees.append(((splits, learning_rate * gradients / weights), covers))
    finally:
        binned_rdd.unpersist()
    return new_trees


def _grow_tree(
    build_histograms: Callable, find_best_split: Callable, max_depth: int
) -> tuple[list, list]:
    """Grow a tree level by level. Return its splits and each node's row count, weight and gradient."""
    level_hists = dict(enumerate(build_histograms([], [0])))
    splits = []
    totals = [level_hists[0][:, 0].sum(axis=1)]
    for depth in range(1, max_depth + 1):
        split_nodes = []
        for node, hist in level_hists.items():
            if best_split := find_best_split(hist):
                condition, left, right = best_split
                children = len(totals), len(totals) + 1
                split_nodes.append(
                    (hist, *(children if left[0] <= right[0] else children[::-1]))
                )
                splits.append((node, *condition))
                totals += [left, right]
        level_hists = {}
        for batch in batched(split_nodes if depth < max_depth else [], _NODES_PER_PASS):
            child_hists = build_histograms(splits, [smaller for _, smaller, _ in batch])
            for (parent_hist, smaller, larger), child_hist in zip(batch, child_hists):
                # Zero out rounding error in empty bins so that equivalent thresholds still tie.
                level_hists |= {
                    smaller: child_hist,
                    larger: (parent_hist - child_hist)
                    * (parent_hist[0] > child_hist[0]),
                }
    return splits, totals


def _best_split(
    sides: Sequence[tuple], tests: Sequence[tuple], sums: np.ndarray
) -> tuple | None:
    """Return the first split with the largest variance reduction, and its left and right totals."""
    total = sums[:, 0].sum(axis=1, keepdims=True)
    left = np.hstack([sums[:, byte] @ is_left for byte, is_left in sides])
    valid_indices = np.flatnonzero(
        np.minimum(left[0], total[0] - left[0]) >= MIN_ROWS_PER_LEAF
    )
    left, right = left[:, valid_indices], total - left[:, valid_indices]
    gain = (
        left[1] * right[1] * ((left[2] / left[1] - right[2] / right[1]) / total[1]) ** 2
    )
    if gain.max(initial=0) <= _LEAST_GAIN:
        return None
    best_idx = np.isclose(gain, gain.max(), rtol=1e-12, atol=0).argmax()
    return tests[valid_indices[best_idx]], left[:, best_idx], right[:, best_idx]


def _as_nodes(splits: Sequence[tuple], values: np.ndarray, covers: np.ndarray) -> Node:
    nodes = [Leaf(float(value), int(cover)) for value, cover in zip(values, covers)]
    for i, (node, feature_idx, _, threshold) in reversed(list(enumerate(splits))):
        children = nodes[2 * i + 1 : 2 * i + 3]
        nodes[node] = Split(
            FEATURES[feature_idx], threshold, *children, nodes[node].cover
        )
    return nodes[0]
