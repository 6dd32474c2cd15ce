"""An append-only, file-based log of small records, each written atomically."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from staycast.sources import storage


class CommitLog(Sequence[dict]):
    """A single-writer, multi-reader log of consecutively numbered JSON files in ``path/_ledger``.

    The end of the log is found by exponential search from the last known record, which avoids
    directory listings.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._known = 0

    def __len__(self) -> int:
        length, stride = self._known, 1
        while self._holds(length + stride):
            length, stride = length + stride, 2 * stride
        while stride := stride // 2:
            if self._holds(length + stride):
                length += stride
        self._known = length
        return length

    def __getitem__(self, index: int) -> dict:
        return json.loads(
            storage.read_text(self._spark, self._file(range(len(self))[index]))
        )

    def append(self, record: dict) -> None:
        """Append a record atomically."""
        storage.write_text(
            self._spark, self._file(len(self)), json.dumps(record, indent=2)
        )

    def _holds(self, n_records: int) -> bool:
        return storage.exists(self._spark, self._file(n_records - 1))

    def _file(self, index: int) -> str:
        return f"{self._path}/_ledger/{index:012d}.json"
