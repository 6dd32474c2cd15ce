import hashlib
import statistics
import struct

import xxhash
from pyspark.sql.functions import col

from staycast.llm import multiset_hash
from staycast.llm.multiset_hash import (
    LANES,
    remove_paragraphs,
    fingerprint,
    add_paragraphs,
    fingerprint_similarity,
)
from staycast.sources.files import create_small_dataframe
from tests.llm.corpus import (
    assert_passed_through,
    assert_runs_no_python,
    make_documents_df,
    generate_text,
)


def brute_force_hash(text):
    lane_sums = [0] * LANES
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(LANES):
            seed = xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
            lane_sums[lane] += struct.unpack(
                ">h", xxhash.xxh64_digest(digest, seed)[:2]
            )[0]
    return "".join(f"{total % 2**32:08x}" for total in lane_sums)


def evaluate_on_pairs(spark, pairs, build_expr):
    pairs_df = create_small_dataframe(spark, pairs, {"a": "string", "b": "string"})
    return [
        value for (value,) in pairs_df.select(build_expr(col("a"), col("b"))).collect()
    ]


def test_fingerprints_match_brute_force(odd_docs, no_docs):
    result_df = multiset_hash.with_fingerprint(odd_docs)
    rows = result_df.collect()
    assert [row.fingerprint for row in rows] == [
        brute_force_hash(row.text) for row in rows
    ]
    assert_passed_through(rows)
    assert_runs_no_python(result_df)
    assert multiset_hash.with_fingerprint(no_docs).collect() == []


def test_fingerprint_depends_on_multiplicity_but_not_order(spark):
    pairs = [
        ("a\nb", "b\n\na\n"),
        (None, ""),
        ("a\nb", "a\nb\nb"),
        ("a\n" * 2**16, ""),
        ("a", "A"),
    ]
    matches = evaluate_on_pairs(
        spark, pairs, lambda a, b: fingerprint(a) == fingerprint(b)
    )
    assert matches == [True, True, False, False, False]


def test_incremental_add_and_remove_match_full_recompute(spark):
    pairs = [
        (generate_text(1, 100), generate_text(2, 30)),
        ("a", "a"),
        ("", "b"),
        ("a", None),
    ]
    combined_texts = [f"{a}\n{b or ''}" for a, b in pairs]
    after_add = evaluate_on_pairs(
        spark, pairs, lambda a, b: add_paragraphs(fingerprint(a), b)
    )
    assert after_add == [brute_force_hash(text) for text in combined_texts]
    removal_pairs = [(text, b) for text, (_, b) in zip(combined_texts, pairs)]
    after_remove = evaluate_on_pairs(
        spark, removal_pairs, lambda a, b: remove_paragraphs(fingerprint(a), b)
    )
    assert after_remove == [brute_force_hash(a) for a, _ in pairs]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def compute_similarities(n_shared):
        lines_per_doc = [generate_text(seed, 240).split("\n") for seed in range(20)]
        pairs = [
            ("\n".join(lines[:10]), "\n".join(lines[10 - n_shared :][:10]))
            for lines in lines_per_doc
        ]
        return evaluate_on_pairs(
            spark,
            pairs,
            lambda a, b: fingerprint_similarity(fingerprint(a), fingerprint(b)),
        )

    assert set(compute_similarities(10)) == {1.0}
    for n_shared in (0, 5, 9):
        similarities = compute_similarities(n_shared)
        assert all(0 <= similarity < 1 for similarity in similarities)
        assert abs(statistics.mean(similarities) - n_shared / 10) < 0.1


def test_aggregate_fingerprint_matches_hash_of_all_group_paragraphs(spark):
    docs_df = make_documents_df(
        spark, enumerate(["a\nb", "c", "c\na", "b"]), sources=("x", "x", None, None)
    )
    fingerprints_df = multiset_hash.with_fingerprint(docs_df)
    by_source = dict(
        multiset_hash.aggregate_fingerprints(fingerprints_df, ["source"]).collect()
    )
    assert by_source == dict.fromkeys(["x", None], brute_force_hash("a\nb\nc"))
    corpus_fingerprint = (
        multiset_hash.aggregate_fingerprints(fingerprints_df).first().fingerprint
    )
    assert corpus_fingerprint == brute_force_hash("a\nb\nc\n" * 2)
