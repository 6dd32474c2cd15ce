from bisect import bisect_left

import pytest

from staycast.llm.id_ranges import compute_range_bounds, range_partition_id


@pytest.mark.parametrize("sorted_by_many_tasks", [False, True])
def test_range_partitions_are_balanced_for_skewed_ids(
    spark, configure, sorted_by_many_tasks
):
    configure({"spark.sql.adaptive.enabled": not sorted_by_many_tasks})
    docs_df = spark.range(400_000).selectExpr(
        "if(id % 3 = 0, -id, id * id * id) AS doc_id"
    )
    counts_df = docs_df.groupBy(
        range_partition_id(compute_range_bounds(docs_df, 100))
    ).count()
    partition_sizes = [size for _, size in counts_df.collect()]
    assert 90 <= len(partition_sizes) <= 105 and max(partition_sizes) < 2.5 * 4_000


def test_null_and_duplicate_ids_map_to_ordered_partitions(odd_docs):
    bounds = compute_range_bounds(odd_docs, 4)
    assert bounds and bounds == sorted(set(bounds))
    for doc_id, partition_id in odd_docs.select(
        "doc_id", range_partition_id(bounds)
    ).collect():
        assert partition_id == (
            len(bounds) if doc_id is None else bisect_left(bounds, doc_id)
        )


def test_empty_input_or_single_partition_has_no_bounds(odd_docs, no_docs):
    assert compute_range_bounds(no_docs, 4) == compute_range_bounds(odd_docs, 1) == []
