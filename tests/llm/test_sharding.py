import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from staycast.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_runs_no_python,
    get_executed_plan,
)


def draw_samples(spark, n, *distribution_params):
    param_cols = (lit(param).cast("long") for param in distribution_params)
    samples_df = spark.range(n).select(
        sharding.sample_hypergeometric(*param_cols, xxhash64("id"))
    )
    return np.array(samples_df.collect()).ravel()


def assert_exact_shard_slots(rows, n_shards):
    expected = [
        (position % n_shards, position // n_shards) for position in range(len(rows))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


@pytest.mark.parametrize(
    "total, marked, taken", [(20, 7, 9), (10, 8, 7), (5, 5, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, taken):
    observed = Counter(draw_samples(spark, 20_000, total, marked, taken))
    n = 20_000
    for k in range(taken + 1):
        n_combinations = math.comb(marked, k) * math.comb(total - marked, taken - k)
        expected = n * n_combinations / math.comb(total, taken)
        assert abs(observed[k] - expected) <= 4.5 * math.sqrt(expected)


def test_hypergeometric_sampling_supports_large_populations(spark):
    samples = draw_samples(spark, 400, 4 * 10**10, 10**10, 10**6)
    expected_std = math.sqrt(10**6 * 0.25 * 0.75)
    assert abs(samples.mean() - 250_000) < expected_std / 5
    assert 0.85 < samples.std() / expected_std < 1.15


def test_communication_matrix_has_exact_row_and_column_sums(spark):
    row_sums = [5, 0, 900, 13, 1, 0, 40, 41]
    column_sums = [334, 0, 333, 333]
    rows = sharding.communication_matrix(spark, row_sums, column_sums, seed=1).collect()
    matrix = np.array([counts for _, counts in sorted(rows)])
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        row_sums,
        column_sums,
    )


@pytest.mark.parametrize("n_shards", [1, 4, 40])
def test_edge_case_rows_get_unique_shard_slots(odd_docs, n_shards):
    sharded_df = sharding.shuffle_into_shards(
        odd_docs.withColumn("Slot", lit("old")), n_shards
    )
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_exact_shard_slots(rows, n_shards)
    assert_passed_through(rows)
    assert_runs_no_python(sharded_df)


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def get_assignments(n_partitions, seed):
        docs_df = spark.range(0, 6_000, 1, n_partitions).toDF("doc_id")
        return np.array(
            sorted(sharding.shuffle_into_shards(docs_df, 3, seed).collect())
        )

    baseline = get_assignments(1, seed=0)
    reseeded = get_assignments(4, seed=1)
    assert (baseline == get_assignments(7, seed=0)).all()
    for left, right in [
        (baseline[:, 0] // 2_000, baseline[:, 1]),
        (baseline[:, 1], reseeded[:, 1]),
    ]:
        assert np.abs(np.bincount(3 * left + right) - 6_000 / 9).max() < 80
    assert abs(np.corrcoef(baseline[:, 0], baseline[:, 2])[0, 1]) < 0.05


def test_large_shuffle_does_not_broadcast(spark):
    sharded_df = sharding.shuffle_into_shards(spark.range(2_000_000).toDF("doc_id"), 40)
    assert "Broadcast" not in get_executed_plan(sharded_df)


def test_shards_are_stored_in_slot_order(spark, tmp_path):
    sharded_df = sharding.shuffle_into_shards(spark.range(50).toDF("doc_id"), 2)
    assert_exact_shard_slots(
        sharding.write_shards(sharded_df, str(tmp_path), 20).collect(), 2
    )
    (file,) = (tmp_path / "shard=1" / "run=0").glob("*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(range(20))


def test_accepts_empty_input_and_rejects_zero_shards(no_docs):
    assert sharding.shuffle_into_shards(no_docs, 3).collect() == []
    with pytest.raises(ValueError, match="shard"):
        sharding.shuffle_into_shards(no_docs, 0)


def test_query_returns_size_and_checksum_per_document(spark, small):
    texts = dict(
        queries.read_documents(spark, small.folder).select("doc_id", "text").collect()
    )
    rows = queries.shuffled_shards(spark, small.folder).collect()
    assert_exact_shard_slots(rows, 40)
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
