import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from staycast.llm import bpe, queries, ragged
from staycast.llm.vocabulary import bytes_to_unicode, load_vocabulary
from staycast.sources.files import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_passed_through,
    get_executed_plan,
    generate_text,
)

# Pre-tokenization regex used by byte-level BPE vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def by_ranks():
    contents = Path(
        os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_VOCABULARY
    ).read_text()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, contents.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(load_vocabulary(queries.MULTILINGUAL_VOCABULARY))


def encode_all(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def test_each_byte_maps_to_unique_printable_character():
    characters = bytes_to_unicode()
    assert len(set(characters)) == 256
    assert [characters[byte] for byte in b"A \n\xad"] == ["A", "Ġ", "Ċ", "Ń"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(" \n\t'slea1.éè\u00a0\u2003\u3000漢👧", max_size=30), min_size=1)
)
def test_splitting_and_caching_preserve_token_ids(encoder, by_ranks, texts):
    assert encode_all(encoder, texts) == by_ranks.encode_ordinary_batch(texts)


def test_rank_vocabulary_matches_tiktoken_on_edge_cases_and_unicode(encoder, by_ranks):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(f"a{c}'s 1{c}  " for c in characters)
    ]
    assert encode_all(encoder, texts) == by_ranks.encode_ordinary_batch(texts)


def test_cache_eviction_preserves_token_ids(encoder, by_ranks, monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", 5_000)
    for seed in range(5):
        text = generate_text(seed, 200)
        assert encode_all(encoder, [text]) == [by_ranks.encode_ordinary(text)]


def test_ids_offsets_and_decoding_on_edge_case_rows(
    odd_docs, vocabulary, plain_encoding, monkeypatch
):
    monkeypatch.setattr(ragged, "SLICE_BYTES", 50)
    encoded_df = bpe.encode(
        odd_docs.withColumn("ids", lit(1)), vocabulary, offsets=True
    )
    decoded_text = bpe.decode_text(col("ids"), vocabulary)
    result_df = encoded_df.withColumns(
        {"back": decoded_text, "ids": bpe.unpack_ids(col("ids"))}
    )
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and "Exchange" not in get_executed_plan(
        result_df
    )
    assert_passed_through(rows)
    for row in rows:
        expected = plain_encoding(row.text)
        assert (row.ids, row.n_tokens) == (expected.ids, len(expected.ids))
        assert list(zip(row.starts, row.ends)) == expected.offsets
        assert row.back == (row.text or "")


def test_truncated_character_decodes_to_replacement_character(
    spark, vocabulary, plain_encoding
):
    ids = np.array(plain_encoding("a🜁").ids, "<u4")
    rows = [(ids.tobytes(),), (ids[:-1].tobytes(),), (None,)]
    packed_df = create_small_dataframe(spark, rows, {"ids": "binary"})
    texts = packed_df.select(bpe.decode_text(col("ids"), vocabulary)).collect()
    assert [text for (text,) in texts] == ["a🜁", "a\ufffd", ""]


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, vocabulary, plain_encoding
):
    # The test input is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    ids = bpe.encode(docs_df, vocabulary).first().ids
    assert np.frombuffer(ids, "<u4").tolist() == plain_encoding("a\ufffdb").ids


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert bpe.encode(no_docs, vocabulary).collect() == []


def test_rejects_vocabulary_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_round_trip_query_matches_tiktoken(spark, small, by_ranks):
    expected = {}
    for doc in queries.read_documents(spark, small.folder).collect():
        ids = np.array(by_ranks.encode_ordinary(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc.text.encode())
        )
        expected[doc.doc_id] = (len(ids), *digests, len(doc.text))
    rows = queries.bpe_round_trip(spark, small.folder).collect()
    assert {row.doc_id: row[1:] for row in rows} == expected
