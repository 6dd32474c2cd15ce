"""Tree ensemble inference, as an Arrow UDF over the feature columns used in splits.

A nested SQL conditional gives the same results at about the same cost per row. But with thousands
of nodes it takes seconds to plan and compile in every query and micro-batch, and it exceeds the
JVM method size limit under whole-stage code generation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from staycast.functions.sql import quote
from staycast.model import Leaf, Node, TreeModel, walk


def predict_margin(model: TreeModel, staged: bool = False) -> Column:
    """Predict the churn log-odds or, if ``staged``, an array of the log-odds after each tree.

    Trees are summed in a fixed order, so identical rows get identical scores. Missing values take
    the right branch.
    """
    features = model.used_features or model.features[:1]
    trees = [_flatten_tree(tree, features) for tree in model.trees.values()]

    # The UDF is nested so it is pickled by value and executors do not need this package installed.
    @arrow_udf("array<double>" if staged else "double")
    def predict_margin_udf(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        margin = np.zeros(len(values[0]))
        staged_margins = []
        for steps, leaf_values in trees:
            stack = []
            for step in steps:
                if isinstance(step, tuple):
                    (feature_idx, threshold), left, right = (
                        step,
                        stack.pop(),
                        stack.pop(),
                    )
                    step = right + (values[feature_idx] <= threshold) * (left - right)
                stack.append(step)
            margin = margin + leaf_values.take(stack.pop())
            if staged:
                staged_margins.append(margin)
        if not staged:
            return pa.array(margin)
        offsets = np.arange(len(margin) + 1, dtype=np.int32) * len(trees)
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(staged_margins).ravel()
        )

    return predict_margin_udf(*(expr(f"double({quote(name)})") for name in features))


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"1D / (1D + exp(-({log_odds})))"


def _flatten_tree(tree: Node, features: list[str]) -> tuple[list, np.ndarray]:
    """Flatten a tree in post-order: leaves as indices, splits as (feature index, threshold)."""
    nodes = list(walk(tree))[::-1]
    index_type = np.min_scalar_type(-len(nodes)).type
    steps = [
        (
            index_type(i)
            if isinstance(node, Leaf)
            else (features.index(node.feature), node.threshold)
        )
        for i, node in enumerate(nodes)
    ]
    return steps, np.array(
        [node.value if isinstance(node, Leaf) else 0.0 for node in nodes]
    )
