"""Save and load models as a Parquet table with one row per tree node, plus a manifest.

The manifest holds the feature order and the training parameters. It is written last, so a model
directory without one is incomplete. A plain node table may hold several models, selected by name.
"""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycast.model import MAX_NODES, Leaf, Node, Split, TreeModel
from staycast.schema import TABLE_SCHEMAS
from staycast.sources import editions, storage
from staycast.sources.files import read_parquet, create_small_dataframe, write_parquet

MANIFEST = "_model.json"
NODE_COLUMNS = TABLE_SCHEMAS["model_nodes"]


def load_model(spark: SparkSession, path: str, name: str | None = None) -> TreeModel:
    """Load the model that ``save_model`` wrote to ``path``, or model ``name`` from a node table."""
    path = editions.resolve_path(spark, path)
    if name is not None:
        nodes_df = read_parquet(spark, path, NODE_COLUMNS).filter(
            col("model_name") == name
        )
        models = models_from_nodes(nodes_df)
        if name not in models:
            raise LookupError(f"{path} holds no model named {name!r}")
        return models[name]
    if not storage.exists(spark, f"{path}/{MANIFEST}"):
        raise FileNotFoundError(
            f"{path} holds no finished model; for a node table, give a name"
        )
    manifest = json.loads(storage.read_text(spark, f"{path}/{MANIFEST}"))
    (trees,) = _collect_trees(read_parquet(spark, path, NODE_COLUMNS)).values()
    return TreeModel(trees, tuple(manifest["features"]), manifest["params"])


def save_model(
    spark: SparkSession, model: TreeModel, path: str, name: str = "model"
) -> None:
    """Save ``model`` to ``path``. Any previous model stays loadable until the save completes."""
    with editions.publishing(spark, path, "model") as edition_path:
        write_model(spark, model, edition_path, name)


def write_model(
    spark: SparkSession, model: TreeModel, path: str, name: str = "model"
) -> None:
    """Write the node table and manifest for ``model`` to a new directory."""
    write_parquet(build_node_table(spark, model, name).coalesce(1), path)
    manifest = {"features": list(model.features), "params": dict(model.params)}
    storage.write_text(spark, f"{path}/{MANIFEST}", json.dumps(manifest, indent=2))


def models_from_nodes(nodes_df: DataFrame) -> dict[str, TreeModel]:
    """Return all models in a node table, keyed by name, using the default feature order."""
    return {name: TreeModel(trees) for name, trees in _collect_trees(nodes_df).items()}


def build_node_table(spark: SparkSession, model: TreeModel, name: str) -> DataFrame:
    """Flatten ``model`` into one row per node.

    A leaf has no feature and uses its own id for both child ids.
    """

    def flatten_tree(tree_index: int, node: Node, node_path: str) -> Iterator[tuple]:
        node_id = f"{name}-{tree_index}-{node_path}"
        common_fields = (node_id, name, tree_index, len(node_path))
        if isinstance(node, Leaf):
            yield *common_fields, True, "", 0.0, node_id, node_id, node.value, node.cover
        else:
            yield *common_fields, False, node.feature, node.threshold, node_id + "L", node_id + "R", 0.0, node.cover
            yield from flatten_tree(tree_index, node.left, node_path + "L")
            yield from flatten_tree(tree_index, node.right, node_path + "R")

    rows = (
        row
        for tree_index, tree in model.trees.items()
        for row in flatten_tree(tree_index, tree, "")
    )
    return create_small_dataframe(spark, rows, NODE_COLUMNS)


def _collect_trees(nodes_df: DataFrame) -> dict[str, dict[int, Node]]:
    rows = nodes_df.limit(MAX_NODES + 1).collect()
    if len(rows) > MAX_NODES:
        raise ValueError(f"refusing to load more than {MAX_NODES} tree nodes")
    rows_by_id = {row.node_id: row for row in rows}

    def build_tree(node_id: str) -> Node:
        row = rows_by_id[node_id]
        if row.is_leaf:
            return Leaf(row.leaf_value, row.cover)
        return Split(
            row.feature,
            row.threshold,
            build_tree(row.left_id),
            build_tree(row.right_id),
            row.cover,
        )

    trees_by_model: dict[str, dict[int, Node]] = {}
    roots = sorted(
        (r.model_name, r.tree_index, r.node_id) for r in rows if r.node_depth == 0
    )
    for name, tree_index, node_id in roots:
        trees_by_model.setdefault(name, {})[tree_index] = build_tree(node_id)
    return trees_by_model
