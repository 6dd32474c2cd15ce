"""The boosted-tree model produced by training and used for scoring and explanation."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from staycast.schema import FEATURES

# Models are embedded in query plans sent to every task, so cap their size on fit and on load.
MAX_NODES = 250_000


@dataclass(frozen=True)
class Leaf:
    """A leaf that adds ``value`` to the churn log-odds. ``cover`` is its training row count."""

    value: float
    cover: int


@dataclass(frozen=True)
class Split:
    """Sends a row left if its ``feature`` is at most ``threshold``, otherwise right."""

    feature: str
    threshold: float
    left: Node
    right: Node
    cover: int


Node = Leaf | Split


def walk(node: Node) -> Iterator[Node]:
    """Yield the nodes of a tree in pre-order."""
    yield node
    if isinstance(node, Split):
        yield from walk(node.left)
        yield from walk(node.right)


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble indexed in training order. A row's margin is the sum of its leaf values."""

    trees: Mapping[int, Node]
    features: tuple[str, ...] = FEATURES
    params: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = self._split_features() - set(self.features)
        if unknown:
            raise ValueError(f"the model splits on unknown features: {sorted(unknown)}")

    def _split_features(self) -> set[str]:
        nodes = (node for tree in self.trees.values() for node in walk(tree))
        return {node.feature for node in nodes if isinstance(node, Split)}

    @property
    def n_nodes(self) -> int:
        """The number of splits and leaves in all trees."""
        return sum(1 for tree in self.trees.values() for _ in walk(tree))

    @property
    def used_features(self) -> list[str]:
        """The features used in at least one split, in feature order."""
        return sorted(self._split_features(), key=self.features.index)

    @property
    def base_value(self) -> float:
        """The mean margin over the training rows."""
        return sum(
            sum(
                node.value * node.cover for node in walk(tree) if isinstance(node, Leaf)
            )
            / tree.cover
            for tree in self.trees.values()
        )
