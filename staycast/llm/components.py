"""Distributed connected components for graphs of any size and topology.

Uses the large-star and small-star operations from Kiveris et al., "Connected components in
MapReduce and beyond" (2014) to redirect edges to smaller nodes until every component is a star.
Each task also contracts its local edges with union-find, which saves most of the iterations. No
step collects a node's adjacency list, and each iteration is materialized to shared storage.
"""

import math
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.functions.sql import named_columns
from staycast.operators.joins import with_group_aggregates
from staycast.sources.scratch import materialize

# Maximum number of edges a task contracts at a time, to bound its memory usage.
EDGES_AT_ONCE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two long columns. Edge direction, self-loops and duplicates are ignored.
    """
    directed_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(directed_edges.filter("node > root"))
    # The edge count never grows. Use few partitions, as larger ones allow more local contraction.
    n_partitions = max(math.ceil(edges.count() / EDGES_AT_ONCE), 1)
    while True:
        edges = materialize(
            edges.coalesce(n_partitions).mapInArrow(
                _contract_local_edges, "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        *named_columns(is_tangled="any(points) AND count(*) > 1")
    )
    return nodes.filter("is_tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, node)"
    )
    edges_with_min = with_group_aggregates(
        symmetric_edges, ["centre"], "node", {"smallest": "min(node)"}
    )
    return edges_with_min.filter("node > centre").selectExpr(
        "node", "least(centre, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], "root", {"smallest": "min(root)"}
    )
    return edges_with_min.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into stars with union-find, preserving connectivity."""
    edges = (
        edge
        for batch in batches
        for edge in zip(*batch.to_pydict().values(), strict=True)
    )
    for chunk in batched(edges, EDGES_AT_ONCE):
        parents: dict[int, int] = {}
        for edge in chunk:
            low, high = sorted(_find_root(parents, node) for node in edge)
            if low != high:
                parents[high] = low
        roots = [_find_root(parents, node) for node in parents]
        yield pa.record_batch({"node": list(parents), "root": roots})


def _find_root(parents: dict[int, int], node: int) -> int:
    """Return the root of ``node``, applying path halving to speed up later lookups."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
