import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from staycast.llm import queries
from staycast.llm.token_files import (
    from_planes,
    read_token_files,
    read_token_range,
    to_planes,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_plane_encoding_round_trips_uint32_ids(token_ids, plane_bits):
    planes = to_planes(np.array(token_ids, "<u4"), plane_bits)
    assert from_planes(planes, plane_bits, len(token_ids)).tolist() == token_ids


def test_planes_group_bits_by_significance():
    assert to_planes(np.array([0x0102, 0x0304], "<u4"), 8) == [b"\x02\x04", b"\x01\x03"]
    assert to_planes(np.array([1, 2, 3], "<u4"), 1) == [b"\xa0", b"\x60"]


@pytest.mark.parametrize("plane_bits, ids_per_chunk", [(8, 2**18), (1, 61)])
def test_edge_case_rows_round_trip_in_order(
    spark, odd_docs, vocabulary, plain_encoding, tmp_path, plane_bits, ids_per_chunk
):
    path = str(tmp_path / "a folder")
    index_df = write_token_files(
        odd_docs, vocabulary, path, 70_000, plane_bits, ids_per_chunk
    )
    assert max(chunk.n_ids for chunk in index_df.collect()) <= ids_per_chunk
    expected, offset = [], 0
    for doc_id, text in sorted(
        EDGE_CASE_ROWS, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    ):
        token_ids = [*plain_encoding(text).ids, 70_000]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    assert read_token_files(spark, path).orderBy("start").collect() == expected

    spans = sorted(read_token_range(spark, path, 100, 2_000).collect())
    assert spans[0].start == 100
    assert (
        b"".join(span.ids for span in spans)
        == b"".join(doc[3] for doc in expected)[400:8_000]
    )


def test_empty_input_produces_empty_token_stream(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, vocabulary, str(tmp_path), 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_ignores_orphan_files_and_detects_corruption(spark, vocabulary, tmp_path):
    docs_df = make_documents_df(spark, [(1, generate_text(1, 500))])
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(docs_df, vocabulary, str(tmp_path), 0)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, vocabulary, str(tmp_path), 0)

    (file,) = tmp_path.glob("*.planes")
    (tmp_path / "part-00000-lost.planes").write_bytes(b"left by a lost task")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    content = bytearray(file.read_bytes())
    content[len(content) // 3] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="Zstd"):
        read_token_files(spark, str(tmp_path)).collect()


def test_round_trip_query_matches_reference_tokenizer(spark, small, plain_encoding):
    expected, offset = [], 0
    for doc in queries.read_documents(spark, small.folder).orderBy("doc_id").collect():
        token_ids = np.array([*plain_encoding(doc.text).ids, 0], "<u4")
        expected.append(
            (doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert (
        sorted(queries.token_file_round_trip(spark, small.folder).collect()) == expected
    )
