"""Train the gradient-boosted tree model used by the other jobs."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from staycast.functions.encoding import feature_vector
from staycast.functions.sql import quote
from staycast.model import MAX_NODES, Leaf, Node, Split, TreeModel
from staycast.operators.histogram_trees import MIN_ROWS_PER_LEAF, grow
from staycast.operators.scoring import with_margin
from staycast.schema import DEFAULT_SEED, FEATURES, INDICATOR_FEATURES
from staycast.sources.scratch import checkpoint, create_scratch_folder

# MLlib tasks start faster than histogram aggregation tasks, but cost several times more per row.
_MOST_ROWS_FOR_MLLIB = 100_000

# (min, max) rows per task. Every tree level is a Spark job. Below the minimum, launch overhead
# dominates; above the maximum, tasks read too much data, as each example takes over 500 bytes.
_ROWS_PER_TASK = (5_000, 250_000)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters: learning rate, leaves per tree and number of trees."""

    lr: float = 0.05
    num_leaves: int = 10
    n_estimators: int = 100
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.lr <= 1 and self.num_leaves >= 2 and self.n_estimators >= 1):
            raise ValueError(
                f"need 0 < lr <= 1, two leaves and one tree at least: {self}"
            )
        self.require_room()

    def require_room(self, n_existing_nodes: int = 0) -> None:
        """Raise ``ValueError`` if these settings could produce a model too large to load."""
        if (
            n_existing_nodes + self.n_estimators * (2 ** (self.max_depth + 1) - 1)
            > MAX_NODES
        ):
            raise ValueError(
                f"{self} could give a model of more than {MAX_NODES} tree nodes"
            )

    @property
    def max_depth(self) -> int:
        """The minimum depth that fits ``num_leaves``, since MLlib limits depth, not leaf count."""
        return (self.num_leaves - 1).bit_length()


DEFAULT_PARAMS = BoostingParams()


def prepare_training_examples(
    features: DataFrame, keep: Sequence[str] = (), n_rows: int | None = None
) -> DataFrame:
    """Build MLlib ``features`` and ``label`` columns, resize the partitions and checkpoint.

    Training reads the examples hundreds of times. Checkpointing truncates the lineage for all those
    tasks, and lets a lost executor's partitions be reread instead of recomputed.

    ``features`` should be materialized, because it is resized without a shuffle: an oversized
    partition is read by several tasks, each keeping one hash bucket. The largest partition sets the
    number of buckets, and partitions are coalesced only as far as they would still fit in a task
    if each were that large.
    """
    n_rows = features.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("there are no training rows")
    min_rows, max_rows = _ROWS_PER_TASK
    target_size = min(
        max_rows,
        max(min_rows, n_rows / features.sparkSession.sparkContext.defaultParallelism),
    )
    (largest_size,) = (
        features.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    n_buckets = max(1, round(largest_size / target_size))
    coalesce_factor = max(1, int(target_size / largest_size))
    n_partitions = (
        1
        if n_rows <= target_size
        else -(-features.rdd.getNumPartitions() * n_buckets // coalesce_factor)
    )
    # Include ids in the hash, since many subscribers can have identical features.
    hash_columns = (
        quote(name)
        for name in features.columns
        if name not in (*INDICATOR_FEATURES, *keep)
    )
    bucket_id = expr(f"pmod(xxhash64({', '.join(hash_columns)}), {n_buckets})")
    buckets = (features.filter(bucket_id == i) for i in range(n_buckets))
    resized = reduce(DataFrame.union, buckets).coalesce(n_partitions)
    vector = array_to_vector(expr(feature_vector())).alias("features")
    return checkpoint(resized.select(vector, expr("double(churn) AS label"), *keep))


def fit(examples: DataFrame, params: BoostingParams) -> TreeModel:
    """Fit gradient-boosted trees to the output of ``prepare_training_examples``.

    Small datasets use MLlib's ``GBTClassifier``. Large ones use a histogram-based implementation
    of the same algorithm.
    """
    n_rows = examples.count()
    if n_rows > _MOST_ROWS_FOR_MLLIB:
        # MLlib's margin is half the log-odds. Its first tree fits twice the gradient at full
        # weight, and later trees fit four times the gradient, scaled by the learning rate.
        learning_rates = [4.0] + [8 * params.lr] * (params.n_estimators - 1)
        initial_examples = examples.withColumn("margin", lit(0.0))
        trees = grow(
            initial_examples, n_rows, learning_rates, params.max_depth, params.seed
        )
        return TreeModel(dict(enumerate(trees)), FEATURES, asdict(params))
    spark = examples.sparkSession
    gbt_model = GBTClassifier(
        maxIter=params.n_estimators,
        stepSize=params.lr,
        maxDepth=params.max_depth,
        minInstancesPerNode=MIN_ROWS_PER_LEAF,
        seed=params.seed,
    ).fit(examples)
    # PySpark exposes tree nodes and their row counts only through the saved model.
    path = f"{create_scratch_folder(spark, 'fit')}/model"
    gbt_model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    # MLlib's margin is half the log-odds.
    trees = {
        index: _convert_mllib_tree(
            [node for node in nodes if node.treeID == index], 2 * weight
        )
        for index, weight in enumerate(gbt_model.treeWeights)
    }
    return TreeModel(trees, FEATURES, asdict(params))


def extend(
    features: DataFrame,
    previous: TreeModel,
    params: BoostingParams,
    n_rows: int | None = None,
) -> TreeModel:
    """Warm-start from the margins of ``previous`` and append ``params.n_estimators`` more trees.

    MLlib's boosting does not accept initial margins, so each tree is one Newton step on the log
    loss (LogitBoost; Friedman, Hastie and Tibshirani, 2000): a regression tree fitted to gradient /
    Hessian and weighted by the Hessian. A lower bound on the Hessian prevents overshooting.
    """
    params.require_room(previous.n_nodes)
    n_rows = features.count() if n_rows is None else n_rows
    examples = prepare_training_examples(
        with_margin(features, previous), ["margin"], n_rows
    )
    learning_rates = [params.lr] * params.n_estimators
    new_trees = grow(
        examples, n_rows, learning_rates, params.max_depth, params.seed, params.lr / 4
    )
    trees = {**previous.trees, **dict(enumerate(new_trees, max(previous.trees) + 1))}
    return TreeModel(trees, FEATURES, asdict(params) | {"n_estimators": len(trees)})


def _convert_mllib_tree(nodes: Sequence[Row], scale: float) -> Node:
    """Build a tree from MLlib's saved nodes, multiplying its predictions by ``scale``."""
    nodes_by_id = {node.id: node for node in nodes}

    def build(node: Row) -> Node:
        if node.leftChild < 0:
            return Leaf(scale * node.prediction, node.rawCount)
        (threshold,) = node.split.leftCategoriesOrThreshold
        left = build(nodes_by_id[node.leftChild])
        right = build(nodes_by_id[node.rightChild])
        return Split(
            FEATURES[node.split.featureIndex], threshold, left, right, node.rawCount
        )

    return build(nodes_by_id[0])
