"""Brute-force reference implementations of the metrics and Shapley values, for small inputs only."""

import math
from collections.abc import Mapping
from itertools import combinations

import numpy as np

from staycast.model import Leaf, Node, Split, TreeModel, walk


def roc_auc(labels, probs) -> float:
    labels = np.asarray(labels)
    probs = np.asarray(probs)
    pairwise_diffs = probs[labels == 1][:, None] - probs[labels == 0]
    return float(np.mean((np.sign(pairwise_diffs) + 1) / 2))


def average_precision(labels, probs) -> float:
    labels, probs = np.asarray(labels), np.asarray(probs)
    return float(
        np.mean([labels[probs >= threshold].mean() for threshold in probs[labels == 1]])
    )


def log_loss(labels, probs) -> float:
    labels = np.asarray(labels)
    probs = np.asarray(probs)
    return float(-np.mean(np.log(np.where(labels == 1, probs, 1 - probs))))


def expected_tree_output(node: Node, row: Mapping[str, float], known_features) -> float:
    """Return the tree's expected output given only the row's ``known_features``."""
    if isinstance(node, Leaf):
        return node.value
    if node.feature in known_features:
        return expected_tree_output(
            node.left if row[node.feature] <= node.threshold else node.right,
            row,
            known_features,
        )
    return (
        sum(
            c.cover * expected_tree_output(c, row, known_features)
            for c in (node.left, node.right)
        )
        / node.cover
    )


def probability(model: TreeModel, row: Mapping[str, float]) -> float:
    return 1 / (
        1
        + math.exp(
            -sum(expected_tree_output(tree, row, row) for tree in model.trees.values())
        )
    )


def shapley_values(model: TreeModel, row: Mapping[str, float]) -> dict[str, float]:
    """Compute each feature's exact Shapley value by enumerating all feature subsets of each tree."""
    values = dict.fromkeys(model.features, 0.0)
    for tree in model.trees.values():
        features = sorted(
            {node.feature for node in walk(tree) if isinstance(node, Split)}
        )
        n = len(features)
        subsets = (
            frozenset(s) for size in range(n + 1) for s in combinations(features, size)
        )
        expected_outputs = {
            subset: expected_tree_output(tree, row, subset) for subset in subsets
        }
        for subset, subset_output in expected_outputs.items():
            for feature in set(features) - subset:
                marginal_contribution = (
                    expected_outputs[subset | {feature}] - subset_output
                )
                values[feature] += marginal_contribution / (
                    n * math.comb(n - 1, len(subset))
                )
    return values
