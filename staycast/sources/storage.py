"""File system helpers built on the Hadoop FileSystem API, supporting any URI Spark can read."""

import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def get_full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically in every process."""
    fs, hadoop_path = _locate(spark, path)
    uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toASCIIString())
    return f"{uri.scheme}://{uri.netloc}{uri.path.rstrip('/')}"


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` equals or is under ``folder``, comparing fully qualified URIs."""
    return f"{get_full_uri(spark, path)}/".startswith(f"{get_full_uri(spark, folder)}/")


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move_parts(spark: SparkSession, source: str, target: str) -> None:
    """Move the part files from ``source`` to ``target``, preserving their names."""
    fs, source_path = _locate(spark, source)
    for status in fs.listStatus(source_path):
        name = status.getPath().getName()
        if name.startswith("part-"):
            if not fs.rename(status.getPath(), _locate(spark, f"{target}/{name}")[1]):
                raise OSError(f"could not move {source}/{name} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists")
    fs, temp_path = _locate(spark, f"{path}.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _locate(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. ``path`` must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create a new folder at {path}")
    remove_at_exit(spark, path)


def remove_at_exit(spark: SparkSession, own_path: str) -> None:
    """Register a directory that this application just created for deletion on exit."""
    fs, hadoop_path = _locate(spark, own_path)
    fs.deleteOnExit(hadoop_path)
