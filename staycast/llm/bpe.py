"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches.

A document's ids are packed into one binary value of little-endian unsigned 32-bit integers, which a
trainer can memory-map without parsing; ``unpack_ids`` converts it to a Spark array. None of these
operations trigger a shuffle.
"""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from staycast.functions.sql import to_ddl
from staycast.llm import ragged
from staycast.llm.documents import sanitized_text, with_struct_fields
from staycast.llm.vocabulary import Vocabulary

ID_TYPE = "<u4"

# An encoder clears its cache once the cached pieces and their ids exceed this size.
MEMORY_BYTES = 2**26

_PIECES_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Encoder:
    """Per-task BPE encoder that caches the token ids of each distinct piece of text.

    No token extends from a visible character into whitespace, so text can be split there without
    changing its ids. On prose, the resulting pieces have a cache hit rate of about 90%.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        data, byte_offsets = ragged.flatten(vocabulary.token_bytes)
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        self._n_bytes = np.diff(byte_offsets)
        self._n_begun = np.diff(
            ragged.offsets_from_sizes(~is_continuation)[byte_offsets]
        ).astype(np.int32)
        self._n_touched = self._n_begun + is_continuation[byte_offsets[:-1]]
        self._seen = self._seen_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, byte_offsets = ragged.flatten(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[byte_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = ragged.binary_array(data, split_points).dictionary_encode()
        encoded = self._recall(pieces.dictionary).take(pieces.indices)
        ids, piece_offsets = ragged.flatten(encoded, ID_TYPE)
        return ids, piece_offsets[np.searchsorted(split_points, byte_offsets)]

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the decoded text.

        If a character's bytes are split across tokens, each of those tokens spans that character.
        """
        ends = np.cumsum(self._n_begun[ids], dtype=np.int32)
        return ends - self._n_touched[ids], ends

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed ids of distinct pieces, tokenizing and caching any cache misses."""
        if self._seen.nbytes + self._seen_ids.nbytes > MEMORY_BYTES:
            self._seen = self._seen_ids = pa.array([], pa.large_binary())
        piece_idx = pc.index_in(self._seen, value_set=pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_idx >= 0)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[hits]] = hits
        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._seen) + np.arange(len(misses))
        self._seen = pa.concat_arrays([self._seen, misses])
        self._seen_ids = pa.concat_arrays([self._seen_ids, self._tokenize(misses)])
        return self._seen_ids.take(cache_idx)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed ids, batching tokenizer calls across safe split points."""
        data, byte_offsets = ragged.flatten(pieces)
        is_chunk_start = ~_find_safe_split_points(data)[byte_offsets]
        is_chunk_start[::_PIECES_PER_CALL] = True
        chunks = ragged.binary_array(data, byte_offsets[is_chunk_start]).cast(
            pa.large_string()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks.to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encodings), ID_TYPE)
        return ragged.binary_array(
            ids,
            np.searchsorted(
                ragged.offsets_from_sizes(self._n_bytes[ids]), byte_offsets
            ),
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``ids`` and ``n_tokens``. A null or empty text has no ids.

    With ``offsets``, the arrays ``starts`` and ``ends`` give each token's character span. With
    ``round_trip``, ``decoded`` holds the ``decode_bytes`` result, without a second Python worker.

    Rows are processed independently, regardless of id, and empty input gives empty output. Other
    columns are preserved unless an output column has the same name.
    """
    fields = {"ids": "binary", "n_tokens": "long"}
    if offsets:
        fields |= {"starts": "array<int>", "ends": "array<int>"}
    if round_trip:
        fields["decoded"] = "binary"

    @arrow_udf(to_ddl(fields))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in (
            batch[row_slice] for batch in batches for row_slice in ragged.slices(batch)
        ):
            ids, token_offsets = encoder.encode(texts)
            n_tokens = np.diff(token_offsets)
            result = {
                "ids": ragged.binary_array(ids, token_offsets).cast(pa.binary()),
                "n_tokens": n_tokens,
            }
            if offsets:
                starts, ends = encoder.spans(ids)
                base_offsets = starts[np.repeat(token_offsets[:-1], n_tokens)]
                result["starts"] = ragged.list_array(
                    starts - base_offsets, token_offsets
                )
                result["ends"] = ragged.list_array(ends - base_offsets, token_offsets)
            if round_trip:
                result["decoded"] = _decode_batch(result["ids"], vocabulary.token_bytes)
            yield ragged.struct_array(**result)

    return with_struct_fields(docs, encode_udf(sanitized_text()), list(fields))


def decode_bytes(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed ids to bytes. Null decodes to empty bytes; an unknown id fails the job."""
    token_bytes = vocabulary.token_bytes

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _decode_batch(batch[row_slice], token_bytes)
                for row_slice in ragged.slices(batch)
            )

    return decode_udf(coalesce(ids, lit(b"")))


def decode_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed ids to text.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    An incomplete character at the start or end of the ids becomes U+FFFD.
    """
    return make_valid_utf8(decode_bytes(ids, vocabulary).cast("string"))


def unpack_ids(ids: Column) -> Column:
    """Convert packed ids to an integer array. Null becomes an empty array."""

    @arrow_udf("array<int>")
    def unpack_udf(packed_ids: pa.Array) -> pa.Array:
        return ragged.list_array(*ragged.flatten(packed_ids, "<i4"))

    return unpack_udf(coalesce(ids, lit(b"")))


def _decode_batch(packed_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, token_offsets = ragged.flatten(packed_ids, ID_TYPE)
    data, byte_offsets = ragged.flatten(token_bytes.take(ids))
    return ragged.binary_array(data, byte_offsets[token_offsets]).cast(pa.binary())


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte positions where a space or newline follows a visible character."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (
        data[:-1] > 0x20
    )
    after_multibyte = np.flatnonzero(is_split_point[1:] & (data >= 0x80)) + 1
    is_split_point[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    return is_split_point
