"""Exact Shapley values of a tree ensemble, as an Arrow UDF.

Uses the path-dependent formulation of Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018): a row follows its own branch at splits on known features,
and both branches, weighted by cover, at the others. Each leaf is then a product game. For each
feature j on its path, let o_j be 1 if the row satisfies the path's conditions and z_j the fraction
of training rows that do. Owen's multilinear extension gives the leaf's contribution to feature i as

    leaf value * (o_i - z_i) * integral over t in [0, 1] of prod(j != i) (z_j + t * (o_j - z_j))

and Gauss-Legendre quadrature evaluates that polynomial's integral exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from staycast.model import Leaf, Node, Split, TreeModel, walk

# Limit on rows * leaves * features per chunk, to bound memory usage for large trees.
_MAX_CELLS_PER_BATCH = 1_000_000


def shapley_values(vector: Column, model: TreeModel) -> Column:
    """From an ``array<double>`` in the model's feature order, the contributions in that order."""
    trees = [
        _tree_to_arrays(tree, model)
        for tree in model.trees.values()
        if isinstance(tree, Split)
    ]
    n_features = len(model.features)

    # These functions are nested so they are pickled by value and executors do not need this
    # package installed.
    def explain_tree(values: np.ndarray, tree: dict) -> np.ndarray:
        on_path = (tree["low"] < values[:, None]) & (values[:, None] <= tree["high"])
        delta = on_path - tree["share"]
        integral = np.zeros_like(delta)
        for t, weight in tree["quadrature"]:
            factors = tree["share"] + t * delta
            integral += weight * factors.prod(axis=2, keepdims=True) / factors
        # Sum the leaves sequentially so a row's result does not depend on the batch shape.
        return sum((tree["value"] * delta * integral).swapaxes(0, 1))

    @arrow_udf("array<double>")
    def shapley_udf(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
        columns = np.nan_to_num(rows.T, nan=np.inf, posinf=np.inf).copy(order="C")
        result = np.zeros_like(columns)
        for tree in trees:
            # Group rows with the same outcome at every split and explain each group once.
            group_ids = np.zeros(len(rows), np.int64)
            for i, (feature_idx, threshold) in enumerate(tree["splits"], 1):
                group_ids = 2 * group_ids + (columns[feature_idx] <= threshold)
                if i % 24 == 0 or i == len(tree["splits"]):
                    _, first_rows, group_ids = np.unique(
                        group_ids, return_index=True, return_inverse=True
                    )
            values = columns[np.ix_(tree["slots"], first_rows)].T
            chunks = np.array_split(
                values, 1 + len(values) * tree["share"].size // _MAX_CELLS_PER_BATCH
            )
            contributions = np.concatenate(
                [explain_tree(chunk, tree) for chunk in chunks]
            )
            for feature_idx, group_contributions in zip(tree["slots"], contributions.T):
                result[feature_idx] += group_contributions[group_ids]
        offsets = np.arange(0, result.size + 1, n_features, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    return shapley_udf(vector)


def _tree_to_arrays(tree: Split, model: TreeModel) -> dict:
    """Convert a tree to (leaf, feature) arrays of path bounds and cover fractions."""
    splits = sorted(
        {(n.feature, n.threshold) for n in walk(tree) if isinstance(n, Split)}
    )
    features = sorted({feature for feature, _ in splits})
    root_path = dict.fromkeys(features, (-np.inf, np.inf, 1.0))
    values, paths = zip(*_leaf_paths(tree, root_path))
    low, high, cover_fraction = np.array(
        [list(path.values()) for path in paths]
    ).transpose(2, 0, 1)
    nodes, weights = np.polynomial.legendre.leggauss((len(features) + 1) // 2)
    return {
        "splits": [
            (model.features.index(feature), threshold) for feature, threshold in splits
        ],
        "slots": [model.features.index(feature) for feature in features],
        "value": np.array(values)[:, None],
        "low": low,
        "high": high,
        "share": cover_fraction,
        "quadrature": list(zip((nodes + 1) / 2, weights / 2)),
    }


def _leaf_paths(node: Node, path: dict) -> Iterator[tuple[float, dict]]:
    if isinstance(node, Leaf):
        yield node.value, path
        return
    low, high, cover_fraction = path[node.feature]
    for child, interval in (
        (node.left, (low, min(high, node.threshold))),
        (node.right, (max(low, node.threshold), high)),
    ):
        child_entry = (*interval, cover_fraction * child.cover / node.cover)
        yield from _leaf_paths(child, path | {node.feature: child_entry})
