"""Incrementally update usage and scores, processing only the users whose calls changed."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64

from staycast.functions.encoding import N_CALLS
from staycast.functions.sql import to_ddl
from staycast.model import TreeModel
from staycast.operators.features import (
    active,
    join_usage,
    clean_subscribers,
    aggregate_valid_usage,
    encode_features,
)
from staycast.operators.joins import lookup_join
from staycast.operators.scoring import with_probability
from staycast.plans.frozen import load_pinned_model
from staycast.schema import TABLE_SCHEMAS, USAGE_COLUMNS, USAGE_INPUT_SCHEMA
from staycast.sources.files import read_parquet, write_parquet
from staycast.sources.keyed import VersionedKeyedTable
from staycast.sources.scratch import create_scratch_folder

_ACCOUNT = {
    name: dtype
    for name, dtype in TABLE_SCHEMAS["subscribers"].items()
    if name != "user_id"
}
_BEFORE_ANY_DELIVERY = date(1970, 1, 1)

# Target bucket size when subscribers are bucketed for repeated lookups.
ROWS_PER_BUCKET = 250_000


def usage_table(spark: SparkSession, path: str) -> VersionedKeyedTable:
    """Return the table under ``path`` of each caller's minutes and call counts by call type."""
    return VersionedKeyedTable(
        spark, f"{path}/usage", {"user_id": "bigint"} | USAGE_COLUMNS, ["user_id"]
    )


def score_table(spark: SparkSession, path: str) -> VersionedKeyedTable:
    """Return the table under ``path`` with one score per active subscriber row.

    ``account`` is a struct of the remaining subscriber columns. It distinguishes rows that share
    a ``user_id``.
    """
    account_type = f"struct<{to_ddl(_ACCOUNT)}>"
    schema = {
        "user_id": "bigint",
        "account": account_type,
        "n_calls": "bigint",
        "prob": "double",
    }
    return VersionedKeyedTable(spark, f"{path}/scores", schema, ["user_id"])


class ScoreStore:
    """The ``usage`` and ``scores`` tables under one folder, for a fixed subscriber set and model.

    Each update is versioned and written to ``usage`` first, then to ``scores``. Updates are
    idempotent: a retry completes whichever write is missing and is otherwise a no-op.
    """

    def __init__(self, path: str, subscribers: DataFrame, model: TreeModel) -> None:
        self.usage = usage_table(subscribers.sparkSession, path)
        self.scores = score_table(subscribers.sparkSession, path)
        self._subscribers = active(subscribers).withColumn("account", struct(*_ACCOUNT))
        self._model, self._n_buckets = model, 0

    def bucket_subscribers(self) -> None:
        """Hash-partition the subscribers by ``user_id`` so updates read only affected buckets."""
        self._n_buckets = max(math.ceil(self._subscribers.count() / ROWS_PER_BUCKET), 1)
        bucketed = self._subscribers.withColumn("bucket", self._bucket()).repartition(
            "bucket"
        )
        folder = create_scratch_folder(bucketed.sparkSession, "subscribers")
        self._subscribers = write_parquet(bucketed, folder, partition_by=["bucket"])

    def open(self, usage: DataFrame, version: int) -> None:
        """Initialize a new store from ``usage``, or complete an existing store's last update."""
        if self.usage.version() is None:
            self.usage.upsert(usage, version)
        self.rescore()

    def rescore(self) -> None:
        """Recompute and upsert scores for users whose stored usage is newer than their scores.

        The initial run scores every active subscriber, including those without calls.
        """
        last_scored_version = self.scores.version()
        for version in self.usage.versions_after(last_scored_version):
            changed_usage = self.usage.changes(version)
            if last_scored_version is None:
                joined = join_usage(self._subscribers, changed_usage)
            else:
                joined = join_usage(
                    self._subscribers_near(changed_usage), changed_usage, "inner"
                )
            features = encode_features(
                clean_subscribers(joined), ["user_id", "account"]
            )
            scored = with_probability(features, self._model)
            self.scores.upsert(scored.selectExpr("*", f"{N_CALLS} AS n_calls"), version)
            last_scored_version = version

    def merge_delivery(self, calls: DataFrame, day: date) -> None:
        """Merge new calls loaded up to ``day`` into the usage table and rescore their callers.

        Skipped days are included in the next merge. Merging the same day again is a no-op.
        """
        version = day.toordinal()
        previous_version = self.usage.version(as_of=version - 1)
        if previous_version is None:
            raise ValueError(f"the book holds no usage from before {day}")
        is_new = col("load_date").between(date.fromordinal(previous_version + 1), day)
        new_usage = aggregate_valid_usage(calls.filter(is_new))
        old_usage = self.usage.read(as_of=previous_version).join(
            new_usage, "user_id", "left_semi"
        )
        sums = (F.sum(name).alias(name) for name in USAGE_COLUMNS)
        self.usage.upsert(
            new_usage.unionByName(old_usage).groupBy("user_id").agg(*sums), version
        )
        self.rescore()

    def effect_of(self, day: date) -> DataFrame:
        """Return each active row's score before and after ``day``, and whether it was rescored."""
        version = day.toordinal()
        rescored = self.scores.changes(version).selectExpr(
            "user_id", "account", "prob AS rescored"
        )
        previous_scores = self.scores.read(as_of=version - 1)
        return lookup_join(
            previous_scores, rescored.distinct(), ["user_id", "account"]
        ).selectExpr(
            "user_id",
            "rescored IS NOT NULL AS touched",
            "prob AS prob_before",
            "coalesce(rescored, prob) AS prob_after",
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64("user_id"), self._n_buckets).cast("int")

    def _subscribers_near(self, users: DataFrame) -> DataFrame:
        if self._n_buckets <= 1:
            return self._subscribers
        bucket_ids = [
            bucket for (bucket,) in users.select(self._bucket()).distinct().collect()
        ]
        return self._subscribers.filter(col("bucket").isin(bucket_ids))


def delivery_job(
    spark: SparkSession,
    subscribers_path: str,
    calls_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Merge one day's calls (default: the latest) into stored usage and rescore their callers.

    The first run bootstraps usage and scores from all earlier load dates and pins the model for
    later runs. Returns every active subscriber row's score before and after the merge.
    """
    subscribers = read_parquet(spark, subscribers_path, TABLE_SCHEMAS["subscribers"])
    calls = read_parquet(spark, calls_path, USAGE_INPUT_SCHEMA | {"load_date": "date"})
    model = load_pinned_model(spark, output_path, model_path, model_name)
    store = ScoreStore(output_path, subscribers, model)
    day = day or calls.agg(F.max("load_date")).first()[0] or _BEFORE_ANY_DELIVERY
    store.open(
        aggregate_valid_usage(calls.filter(col("load_date") < day)), day.toordinal() - 1
    )
    store.merge_delivery(calls, day)
    return store.effect_of(day)
