import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from staycast.llm import mixing
from staycast.llm.mixing import MixTarget, mix, compute_source_weights
from tests.helpers import table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_runs_no_python,
    make_documents_df,
)

SOURCE_SIZES = {"web": 9_000_000, "books": 900_000, "code": 90_000, None: 10_000}


def compute_weights(spark, target):
    counts_df = table(
        spark, "source string, n_tokens long", [*SOURCE_SIZES.items(), ("none", 0)]
    )
    rows = compute_source_weights(counts_df, target).collect()
    raw_weights = {
        source: size ** rows[0].exponent for source, size in SOURCE_SIZES.items()
    }
    expected = {
        source: weight / sum(raw_weights.values())
        for source, weight in raw_weights.items()
    }
    assert {row.source: row.weight for row in rows} == pytest.approx(expected)
    return rows


def test_exponent_meets_target_entropy(spark):
    rows = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=1_000))
    entropy = -sum(row.weight * math.log(row.weight) for row in rows) / math.log(4)
    assert 0.8 <= entropy < 0.80001


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=3))
    assert 2.999 < max(row.weight * 10**7 / row.source_tokens for row in rows) <= 3


@pytest.mark.parametrize("entropy, exponent", [(0.0, 1.0), (1.0, 0.0)])
def test_exponent_at_entropy_bounds(spark, entropy, exponent):
    rows = compute_weights(spark, MixTarget(entropy, max_epochs=1_000))
    assert rows[0].exponent == pytest.approx(exponent, abs=1e-5)


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        compute_weights(spark, MixTarget(max_epochs=2, budget=3 * 10**7))


def test_sampling_fills_source_quotas_evenly_and_deterministically(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS_PER_SOURCE", 16)
    sources = ("web",) * 8 + ("books", None)
    docs_df = make_documents_df(
        spark, [(i, "w " * (1 + i % 7)) for i in range(1_000)], sources
    )
    target = MixTarget(entropy=1.0, budget=3_000)
    mixed_df = mix(docs_df, target)
    rows = mixed_df.collect()
    assert_runs_no_python(mixed_df)
    for source, expected_sample_counts in {
        "web": {1},
        "books": {2, 3},
        None: {2, 3},
    }.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(len(row.text.split()) for row in source_rows) - 1_000) <= 3.5
        assert (
            abs(sum(row.n_tokens for row in source_rows if row.progress < 0.5) - 500)
            <= 3.5
        )
        assert (
            set(Counter(row.doc_id for row in source_rows).values())
            == expected_sample_counts
        )

    def get_sorted_samples(rows):
        return sorted((row.doc_id, row.epoch, row.progress) for row in rows)

    assert get_sorted_samples(
        mix(docs_df.repartition(5), target).collect()
    ) == get_sorted_samples(rows)
    assert get_sorted_samples(
        mix(docs_df, target, seed=1).collect()
    ) != get_sorted_samples(rows)


def test_proportional_mix_samples_each_nonblank_row_once(odd_docs):
    rows = mix(
        odd_docs.withColumn("weight", lit("old")), MixTarget(entropy=0.0)
    ).collect()
    expected = [
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text and text.split()
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert all(row.n_tokens == len(row.text.encode().split()) for row in rows)
    assert_passed_through(rows)


def test_input_without_tokens_returns_no_rows(no_docs, odd_docs):
    assert mix(no_docs).collect() == []
    assert mix(odd_docs, tokens=lit(None)).collect() == []
