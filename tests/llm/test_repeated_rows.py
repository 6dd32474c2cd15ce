"""Data skew tests: duplicates of one row, or null IDs, may make up a third of a corpus."""

import pytest
from pyspark.sql.functions import spark_partition_id

from staycast.llm import line_dedup, sharding
from staycast.llm.repeated_rows import has_duplicate_ids, pack_with_copy_number
from tests.llm.corpus import make_documents_df


@pytest.fixture
def lopsided(spark, configure):
    """Skewed corpus (1/3 identical rows, 1/3 null IDs), with AQE and broadcast joins off to expose the skew."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    return spark.range(3_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS doc_id",
        "if(id % 3 = 0, 'the same again', 'line ' || id) AS text",
    )


def collect_with_max_partition_share(df) -> tuple[list, float]:
    """Return the collected rows and the fraction of them in the largest partition."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    partition_ids = [row.task for row in rows]
    return rows, max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_multiple_null_ids_count_as_duplicates(spark):
    assert not has_duplicate_ids(
        make_documents_df(spark, [(1, "a"), (2, "a"), (None, "a")])
    )
    assert has_duplicate_ids(
        make_documents_df(spark, [(1, "a"), (None, "b"), (None, "c")])
    )


def test_duplicates_are_numbered_consecutively_across_partitions(lopsided):
    rows, max_partition_share = collect_with_max_partition_share(
        pack_with_copy_number(lopsided)
    )
    assert sorted(row.copy for row in rows if row.doc.doc_id == 0) == list(
        range(1, 1_001)
    )
    assert {row.copy for row in rows if row.doc.doc_id != 0} == {1}
    assert max_partition_share < 0.25


def test_sharding_avoids_skew_from_duplicate_rows_and_null_ids(lopsided):
    rows, max_partition_share = collect_with_max_partition_share(
        sharding.shuffle_into_shards(lopsided, 4)
    )
    assert sorted(row.slot * 4 + row.shard for row in rows) == list(range(3_000))
    assert max_partition_share < 0.25


def test_line_dedup_avoids_skew_from_duplicate_rows(lopsided):
    rows, max_partition_share = collect_with_max_partition_share(
        line_dedup.remove_repeated_lines(lopsided)
    )
    assert len(rows) == 3_000 and sum(row.n_lines_removed for row in rows) == 999
    assert max_partition_share < 0.25
