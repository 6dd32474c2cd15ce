"""Versioned outputs that are published atomically without deleting existing data.

Each version (edition) of an output is written to its own subdirectory and committed with a single
commit log record. Readers see the previous edition until that commit, or if the writer fails.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staycast.sources import storage
from staycast.sources.files import require_complete, write_parquet
from staycast.sources.ledger import CommitLog

_PREFIX = "edition-"


@contextmanager
def publishing(spark: SparkSession, path: str, kind: str, **details) -> Iterator[str]:
    """Yield a new output directory and commit it as the latest edition at ``path`` on success.

    ``path`` must be new, empty, or contain editions of the same ``kind``. ``details`` are stored
    in the commit record.
    """
    marker_path = f"{path}/_holds-{kind}"
    if not storage.exists(spark, marker_path):
        if storage.has_content(spark, path):
            raise FileExistsError(f"{path} holds something other than a {kind}")
        storage.touch(spark, marker_path)
    edition = f"{_PREFIX}{uuid.uuid4().hex}"
    yield f"{path}/{edition}"
    CommitLog(spark, path).append({"edition": edition} | details)


def iter_editions_newest_first(spark: SparkSession, path: str) -> Iterator[dict]:
    """Yield the commit record of each edition at ``path``, newest first, with its ``folder``."""
    for record in reversed(CommitLog(spark, path)):
        yield record | {"folder": f"{path}/{record['edition']}"}


def get_latest_edition(spark: SparkSession, path: str) -> dict | None:
    """Return the latest edition's commit record with its ``folder``, or None if there is none."""
    return next(iter_editions_newest_first(spark, path), None)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against its own or its parent's latest edition, else return it unchanged."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if edition := get_latest_edition(spark, path):
        return edition["folder"]
    if name.startswith(_PREFIX) or not parent or parent.endswith(("/", ":")):
        return path
    parent_edition = get_latest_edition(spark, parent)
    return f"{parent_edition['folder']}/{name}" if parent_edition else path


def resolve_committed_path(spark: SparkSession, path: str) -> str:
    """Like ``resolve_path``, but raise if the table is missing or uncommitted."""
    resolved_path = resolve_path(spark, path)
    require_complete(spark, resolved_path)
    return resolved_path


def write_if_absent(
    spark: SparkSession, path: str, kind: str, write_fn: Callable[[str], object]
) -> str:
    """Return the latest edition's directory, publishing one with ``write_fn`` if none exists."""
    if edition := get_latest_edition(spark, path):
        return edition["folder"]
    with publishing(spark, path, kind) as edition_dir:
        write_fn(edition_dir)
    return edition_dir


def append_batch_idempotently(df: DataFrame, path: str, batch_id: str) -> None:
    """Append ``df`` to the unversioned Parquet table at ``path``, at most once per ``batch_id``.

    Part files are staged once and then moved into the table. A retry moves any remaining files.
    """
    spark = df.sparkSession
    staging_path = f"{path}/_batches/{batch_id}"
    edition_dir = write_if_absent(
        spark, staging_path, "batch", lambda target: write_parquet(df, target)
    )
    storage.move_parts(spark, edition_dir, path)
