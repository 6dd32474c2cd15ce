"""Executor-side operations on blocks of training examples, used to grow trees.

A block is ``(columns, label, margin)``, with one array per feature. In a binned block, each column
packs the bin indices of several features into a byte; a feature's bit *field* is its
``(byte, shift, bits)``. A tree is ``(splits, node values)``. Split k is
``(node, feature, bin, threshold)`` and creates the child nodes 2k + 1 and 2k + 2.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def from_matrix(rows: np.ndarray) -> tuple:
    """Build a block from rows of features, label and margin, downcasting small integers to uint8."""
    if not (np.isfinite(rows).all() and np.isin(rows[:, -2], (0, 1)).all()):
        raise ValueError("training needs finite features, and labels that are 0 or 1")
    cast_pairs = (
        (column, column.clip(0, 255).astype(np.uint8)) for column in rows.T[:-1]
    )
    *columns, label = (
        cast if (cast == raw).all() else raw.copy() for raw, cast in cast_pairs
    )
    return columns, label, rows[:, -1].copy()


def joined(blocks: Sequence[tuple]) -> tuple:
    """Concatenate several blocks into one."""
    columns, labels, margins = zip(*blocks)
    return (
        [*map(np.concatenate, zip(*columns))],
        np.concatenate(labels),
        np.concatenate(margins),
    )


def update_margins(block: tuple, trees: Sequence[tuple]) -> tuple:
    """Return the block with the predictions of ``trees`` added to its margins."""
    columns, label, margin = block
    for splits, values in trees:
        nodes = _assign_nodes(
            splits,
            len(label),
            lambda feature, _, threshold: columns[feature] > threshold,
        )
        margin = margin + values.take(nodes)
    return columns, label, margin


def bin_features(
    block: tuple, thresholds: Sequence[Sequence[float]], fields: Sequence[tuple]
) -> tuple:
    """Bin and bit-pack the features. A value's bin index is the number of thresholds below it."""
    columns, label, margin = block
    codes = np.zeros((1 + max(fields)[0], len(label)), np.uint8)
    for column, feature_thresholds, (byte, shift, _) in zip(
        columns, thresholds, fields
    ):
        values = column.astype(np.float64, copy=False)
        bins = np.zeros(len(label), np.uint8)
        for threshold in feature_thresholds:
            bins += values > threshold
        codes[byte] |= bins << shift
    return codes, label, margin


def compute_derivatives(
    label: np.ndarray, margin: np.ndarray, min_hessian: float | None
) -> tuple:
    """Return the negative log-loss gradient and, if ``min_hessian`` is set, the clipped Hessian."""
    prob = 1 / (1 + np.exp(-margin.clip(-700, None)))
    if min_hessian is None:
        return label - prob, None
    return label - prob, np.maximum(prob * (1 - prob), min_hessian)


def build_histogram(
    block: tuple,
    fields: Sequence[tuple],
    trees: Sequence[tuple],
    splits: Sequence[tuple],
    nodes: Sequence[int],
    min_hessian: float | None,
) -> np.ndarray:
    """Aggregate a binned block's row count, weight and gradient by ``nodes``, byte and byte value.

    ``trees`` have not yet been added to the block's margins. ``splits`` belong to the current tree.
    """
    codes, label, margin = block

    def goes_right(feature: int, split_bin: int, _: float) -> np.ndarray:
        byte, shift, bits = fields[feature]
        return codes[byte] & ((2**bits - 1) << shift) > split_bin << shift

    node_offsets = np.full(2 * len(splits) + 1, -1)
    node_offsets[nodes] = 256 * np.arange(len(nodes))
    offsets = node_offsets.take(_assign_nodes(splits, len(label), goes_right))
    if splits:
        selected = np.flatnonzero(offsets >= 0)
        codes, label, margin, offsets = (
            a.take(selected, -1) for a in (codes, label, margin, offsets)
        )
    for tree_splits, values in trees:
        margin = margin + values.take(
            _assign_nodes(tree_splits, len(label), goes_right)
        )
    gradient, hessian = compute_derivatives(label, margin, min_hessian)
    size, sums = 256 * len(nodes), []
    for code in codes:
        hist_idx = offsets + code
        n_rows = np.bincount(hist_idx, None, size)
        weights = n_rows if hessian is None else np.bincount(hist_idx, hessian, size)
        sums.append((n_rows, weights, np.bincount(hist_idx, gradient, size)))
    return (
        np.array(sums, np.float64).reshape(len(codes), 3, -1, 256).transpose(2, 1, 0, 3)
    )


def _assign_nodes(
    splits: Sequence[tuple], n_rows: int, goes_right: Callable
) -> np.ndarray:
    """Return the leaf node id for each example."""
    node_ids = np.zeros(n_rows, np.min_scalar_type(2 * len(splits)))
    for i, (node, *condition) in enumerate(splits):
        node_ids += (node_ids == node) * (
            goes_right(*condition) + node_ids.dtype.type(2 * i + 1 - node)
        )
    return node_ids
