"""Parquet and CSV sources and sinks. Outputs are directories of part files written by executors.

Sinks require a new or empty directory and never delete data. To replace an existing table, publish
a new version through ``editions``.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.functions.sql import to_ddl
from staycast.sources import storage

# RFC 4180 quoting with a header row. Leading and trailing whitespace in fields is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read ``columns`` from a Parquet file or directory, cast to the given types.

    Names are matched case-insensitively. A missing column or incompatible type fails the read.
    """
    df = spark.read.parquet(path)
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in columns if name.lower() not in available_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df.to(StructType.fromDDL(to_ddl(columns)))


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with a header row.

    A header that differs from ``columns``, or a value of the wrong type, fails the read. Without
    ``columns`` the schema is inferred, which costs an extra pass. ``multiline`` allows line
    breaks inside fields, but prevents files from being split across tasks.
    """
    reader = spark.read.options(**CSV_DIALECT, mode="FAILFAST", multiLine=multiline)
    # Unquoted empty fields are always null. A unique null sentinel preserves "" as an empty string.
    reader = reader.option("nullValue", uuid.uuid4().hex)
    if columns is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=to_ddl(columns), enforceSchema=False)


def write_parquet(
    df: DataFrame,
    path: str,
    compression: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return a DataFrame that reads it back."""
    _create_writer(df, path).partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as CSV, with a header row in each part file."""
    _create_writer(df, path).options(**CSV_DIALECT).csv(path)


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is missing or uncommitted. Single files skip the commit check."""
    if not (storage.is_file(spark, path) or storage.is_committed(spark, path)):
        raise FileNotFoundError(f"{path} is missing or was not written to the end")


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise if writing to ``output_path`` would replace any of the job's inputs."""
    for path in input_paths:
        if storage.is_within(spark, path, output_path):
            raise ValueError(
                f"the output {output_path} must not replace the input {path}"
            )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a Python worker task."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _create_writer(df: DataFrame, path: str) -> DataFrameWriter:
    if storage.has_content(df.sparkSession, path):
        raise FileExistsError(f"{path} is not empty")
    writer = df.write.mode("append")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
