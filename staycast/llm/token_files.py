"""Store token ids as compressed bit or byte planes with a chunk index.

Each document's token ids, followed by an end-of-document token, are concatenated into one stream in
ascending ``doc_id`` order. Each task writes a contiguous range of the stream to a ``.planes`` file
in fixed-size chunks. A chunk is transposed into planes, each holding the same bit or byte of every
id, and each plane is compressed as a checksummed zstandard frame. All-zero high planes are omitted.

The Parquet table ``index`` has one row per chunk: its file, offsets, plane sizes and the documents
that end in it. Each task attempt writes a unique file, which is visible to readers only after Spark
commits its index rows, so failed or retried tasks cannot corrupt the stream. Executors access the
files through PyArrow, which must support the folder's file system.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.pandas.types import from_arrow_schema

from staycast.llm import ragged
from staycast.llm.bpe import ID_TYPE, Encoder
from staycast.llm.documents import sanitized_text
from staycast.llm.id_ranges import compute_range_bounds, range_partition_id
from staycast.llm.vocabulary import Vocabulary
from staycast.sources import storage
from staycast.sources.files import require_complete, write_parquet

INDEX_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "id_offset": pa.int64(),
        "n_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "plane_sizes": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_sizes": pa.list_(pa.int64()),
    }
)


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    eos_token_id: int,
    plane_bits: int = 8,
    ids_per_chunk: int = 2**18,
    docs_per_file: int = 50_000,
) -> DataFrame:
    """Tokenize the documents, write them to the new folder ``path`` and return the chunk index.

    ``plane_bits`` is 1 for bit planes or 8 for byte planes. Null or empty text is encoded as just
    ``eos_token_id``. Null document ids sort last, and rows with duplicate ids are all written,
    ordered by text. Empty input produces an empty index, and extra columns are ignored. Only the
    texts are shuffled, once.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane is 1 or 8 bits deep")
    spark = docs.sparkSession
    if storage.has_content(spark, path):
        raise FileExistsError(f"{path} is not empty")
    folder = storage.get_full_uri(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(
            _encode_documents(batches, vocabulary, eos_token_id), ids_per_chunk
        )
        first_chunk = next(chunks, None)
        if first_chunk is not None:
            yield _write_file(chain([first_chunk], chunks), folder, plane_bits)

    n_docs = docs.count()
    n_files = max(
        math.ceil(n_docs / docs_per_file), spark.sparkContext.defaultParallelism
    )
    range_bounds = compute_range_bounds(docs, n_files, n_docs)
    index = (
        docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        .repartitionById(len(range_bounds) + 1, range_partition_id(range_bounds))
        .sortWithinPartitions(asc_nulls_last("doc_id"), "text")
        .mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    )
    return write_parquet(index, f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and packed ``ids``.

    The ids include the end-of-document token. An incomplete folder is rejected, and a corrupt plane
    fails the job.
    """
    index = _read_index_with_offsets(spark, path)
    n_partitions = (index.agg(F.max("part")).first()[0] or 0) + 1
    return (
        index.repartitionById(n_partitions, "part")
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(_read_files, folder=storage.get_full_uri(spark, path)),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read stream positions ``[start, end)`` as rows of ``start`` offset and packed ``ids``.

    Only the chunks overlapping the range are fetched, so training can resume from any offset.
    """
    folder = storage.get_full_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _locate(folder)
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{chunk['file']}") as file:
                ids = _read_chunk(file, chunk)
            slice_start = max(start, chunk["start"])
            ids_in_range = ids[slice_start - chunk["start"] : end - chunk["start"]]
            yield pa.record_batch(
                {"start": [slice_start], "ids": [ids_in_range.tobytes()]}
            )

    chunks = _read_index_with_offsets(spark, path).where(
        f"start < {end} AND start + n_ids > {start}"
    )
    repartitioned = chunks.drop("doc_ids", "doc_sizes").repartition(
        spark.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(read_partition, "start long, ids binary")


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split ids into bit or byte planes, least significant first, omitting unused high planes."""
    shifts = range(0, max(int(ids.max()).bit_length(), 1), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        (np.packbits(plane & 1) if plane_bits == 1 else plane).tobytes()
        for plane in planes
    ]


def from_planes(planes: Iterable[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct token ids from the output of ``to_planes``."""
    ids = np.zeros(n_ids, ID_TYPE)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = np.unpackbits(values, count=n_ids) if plane_bits == 1 else values
        ids |= values.astype(ID_TYPE) << (plane_index * plane_bits)
    return ids


def _read_index_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk index and add each chunk's global stream offset as ``start``."""
    require_complete(spark, f"{path}/index")
    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")
    file_sizes = index.groupBy("part").agg(F.sum("n_ids").alias("size"))
    file_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    with_file_start = index.join(
        file_sizes.select("part", file_start.alias("start")), "part"
    )
    return with_file_start.withColumn("start", col("start") + col("id_offset"))


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, eos_token_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each document's id and its token ids, with ``eos_token_id`` appended."""
    encoder = Encoder(vocabulary)
    for docs in (
        batch[rows] for batch in batches for rows in ragged.slices(batch["text"])
    ):
        ids, offsets = encoder.encode(docs["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
        spans = pairwise((offsets + np.arange(len(offsets))).tolist())
        for doc_id, (start, end) in zip(docs["doc_id"].to_pylist(), spans, strict=True):
            yield doc_id, ids_with_eos[start:end]


def _iter_chunks(
    docs: Iterable[tuple[int | None, np.ndarray]], chunk_size: int
) -> Iterator[tuple[np.ndarray, list, list]]:
    """Yield up to ``chunk_size`` tokens at a time, with ids and sizes of documents ending there."""
    buffer = []
    free_slots = chunk_size
    doc_ids = []
    doc_sizes = []
    for doc_id, ids in docs:
        remaining_ids = ids
        while len(remaining_ids) > free_slots:
            yield np.concatenate(
                [*buffer, remaining_ids[:free_slots]]
            ), doc_ids, doc_sizes
            remaining_ids = remaining_ids[free_slots:]
            buffer = []
            free_slots = chunk_size
            doc_ids = []
            doc_sizes = []
        buffer.append(remaining_ids)
        free_slots -= len(remaining_ids)
        doc_ids.append(doc_id)
        doc_sizes.append(len(ids))
    if buffer:
        yield np.concatenate(buffer), doc_ids, doc_sizes


def _write_file(
    chunks: Iterable[tuple[np.ndarray, list, list]], folder: str, plane_bits: int
) -> pa.RecordBatch:
    """Write this task's chunks to a new file and return their index rows after closing it."""
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.planes"
    fs, root = _locate(folder)
    fs.create_dir(root)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    index_rows = []
    n_written = 0
    with fs.open_output_stream(f"{root}/{file_name}") as file:
        for ids, doc_ids, doc_sizes in chunks:
            frames = [
                compressor.compress(plane) for plane in to_planes(ids, plane_bits)
            ]
            plane_sizes = [len(frame) for frame in frames]
            location = partition_id, file_name, file.tell(), n_written
            entry = *location, len(ids), plane_bits, plane_sizes, doc_ids, doc_sizes
            index_rows.append(dict(zip(INDEX_SCHEMA.names, entry, strict=True)))
            file.writelines(frames)
            n_written += len(ids)
    return pa.RecordBatch.from_pylist(index_rows, INDEX_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read documents in write order, buffering only one chunk and one partial document."""
    fs, root = _locate(folder)
    index_rows = (chunk for batch in batches for chunk in batch.to_pylist())
    for file_name, chunks in groupby(index_rows, itemgetter("file")):
        ids = np.zeros(0, ID_TYPE)
        with fs.open_input_file(f"{root}/{file_name}") as file:
            for chunk in chunks:
                start = chunk["start"] - len(ids)
                ids = np.concatenate([ids, _read_chunk(file, chunk)])
                offsets = ragged.offsets_from_sizes(
                    np.array(chunk["doc_sizes"], np.int64)
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ragged.binary_array(ids, offsets).cast(pa.binary()),
                    }
                )
                ids = ids[offsets[-1] :]


def _read_chunk(file: pa.NativeFile, chunk: dict) -> np.ndarray:
    file.seek(chunk["byte_offset"])
    planes = [zstandard.decompress(file.read(size)) for size in chunk["plane_sizes"]]
    return from_planes(planes, chunk["plane_bits"], chunk["n_ids"])


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Only the S3 scheme differs."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
