"""Upserts on plain Parquet whose cost scales with the change size rather than the table size."""

import uuid
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import takewhile
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from staycast.functions.sql import to_ddl
from staycast.operators.joins import lookup_join
from staycast.sources import storage
from staycast.sources.files import create_small_dataframe, write_parquet
from staycast.sources.ledger import CommitLog


class VersionedKeyedTable:
    """A versioned, merge-on-read table that supports upserts by key.

    Each version consists of a new directory with the rows for the changed keys and a commit log
    entry listing the layers to merge on read. Updates are therefore atomic, replaying a version
    is a no-op, and neither reads nor writes slow down as versions accumulate.

    When the layer count exceeds ``max_layers``, the newest layers are compacted. An older layer is
    included only once the later layers together reach its size, so small changes do not rewrite a
    large table. Directories that the latest version does not reference are needed only for
    ``as_of`` reads and may be left to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        max_layers: int = 12,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = keys
        self._max_layers = max_layers
        self._ledger = CommitLog(spark, path)

    def version(self, as_of: int | None = None) -> int | None:
        """Return the latest committed version (up to ``as_of``, if given), or None."""
        return self._record(as_of).get("version")

    def versions_after(self, version: int | None) -> list[int]:
        """Return the committed versions greater than ``version``, in ascending order."""
        versions_desc = map(itemgetter("version"), reversed(self._ledger))
        return sorted(
            takewhile(lambda v: version is None or v > version, versions_desc)
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Replace all rows for the keys in ``df``. Return False if ``version`` already exists."""
        last_commit = self._record()
        if last_commit and version <= last_commit["version"]:
            if self.version(as_of=version) == version:
                return False
            raise ValueError(
                f"{self.path} is at version {last_commit['version']}, already past {version}"
            )
        change_layer = self._write("changes", version, df)
        layers = [*last_commit.get("layers", []), change_layer]
        if len(layers) > self._max_layers:
            sizes = [layer["bytes"] for layer in layers]
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                -2,
            )
            layers[start:] = [
                self._write("merged", version, self._merge(layers[start:]))
            ]
        self._ledger.append(
            {"version": version, "changes": change_layer, "layers": layers}
        )
        return True

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted by ``version``."""
        commit = self._record(version)
        if commit.get("version") != version:
            raise LookupError(f"{self.path} has no version {version}")
        return self._scan(commit["changes"])

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at version ``as_of``."""
        return self._merge(self._record(as_of).get("layers", []))

    def _record(self, as_of: int | None = None) -> dict:
        last_commit = next(reversed(self._ledger), {})
        if not last_commit or as_of is None or as_of >= last_commit["version"]:
            return last_commit
        n_commits = bisect_right(self._ledger, as_of, key=itemgetter("version"))
        return self._ledger[n_commits - 1] if n_commits else {}

    def _merge(self, layers: list[dict]) -> DataFrame:
        if not layers:
            return create_small_dataframe(self.spark, [], self.columns)
        base_df, *delta_dfs = (
            self._scan(layer).withColumn("_layer", lit(i))
            for i, layer in enumerate(layers)
        )
        if not delta_dfs:
            return base_df.select(*self.columns)
        updates_df = reduce(DataFrame.union, delta_dfs)
        latest_layer_df = updates_df.groupBy(*self.keys).agg(
            F.max("_layer").alias("_newest")
        )
        return (
            lookup_join(base_df.union(updates_df), latest_layer_df, self.keys)
            .filter("_newest IS NULL OR _layer = _newest")
            .select(*self.columns)
        )

    def _write(self, layer_type: str, version: int, df: DataFrame) -> dict:
        name = f"{layer_type}-{version:012d}-{uuid.uuid4().hex}"
        write_parquet(df.select(*self.columns), f"{self.path}/{name}")
        return {
            "folder": name,
            "bytes": storage.size(self.spark, f"{self.path}/{name}"),
        }

    def _scan(self, layer: dict) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            f"{self.path}/{layer['folder']}"
        )
