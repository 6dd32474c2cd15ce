"""Range-partitioned running aggregates match a sequential scan of each sorted group."""

import random
from itertools import groupby

import pytest

from staycast.operators import ordered
from tests.helpers import assert_rows_equal, collect_rows, table

SCHEMA = "team string, step double, amount bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sizes = {"large": 400, None: 60, "": 9, "single": 1}
    return [
        (team, step, rng.randrange(-5, 50))
        for team, size in sizes.items()
        for step in sorted(0.5 + n * 1e-13 for n in rng.sample(range(10_000), size))
    ]


def group_by_team(rows):
    return (list(group) for _, group in groupby(rows, key=lambda row: row[0]))


@pytest.mark.parametrize("max_cuts", [0, 7, 10_000])
def test_running_sums(spark, rows, tiny_slices, monkeypatch, max_cuts):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    df = table(spark, SCHEMA, rows)
    result = ordered.running_sums(df, ["team"], "step", {"so_far": "amount"})
    expected = [
        (*row, sum(r[2] for r in team[: i + 1]), sum(r[2] for r in team))
        for team in group_by_team(rows)
        for i, row in enumerate(team)
    ]
    assert_rows_equal(result, expected)


def test_preceding_maxima(spark, rows, tiny_slices):
    df = table(spark, SCHEMA, rows)
    result = ordered.preceding_maxima(df, ["team"], "step", {"best": "amount"})
    expected = [
        (*row, max((r[2] for r in team[:i]), default=None))
        for team in group_by_team(rows)
        for i, row in enumerate(team)
    ]
    assert_rows_equal(result, expected)


def test_global_row_number_with_composite_sort_key(spark, tiny_slices):
    words = [(n % 3, f'w"{n}\\é') for n in range(50)]
    df = table(spark, "n int, word string", words)
    result = ordered.with_row_number(df, [], "struct(-n, word)")
    ranked = sorted(words, key=lambda row: (-row[0], row[1]))
    assert_rows_equal(
        result, [(*row, position, 50) for position, row in enumerate(ranked, 1)]
    )


def test_order_statistics_count_repeated_values(spark, tiny_slices):
    counts = [(float(value), value % 4 + 1) for value in range(30)]
    values = [value for value, count in counts for _ in range(count)]
    result = ordered.order_statistics(
        table(spark, "value double, count bigint", counts), [], ["1", "n DIV 2", "n"]
    )
    expected = [values[0], values[len(values) // 2 - 1], values[-1]]
    assert_rows_equal(
        result, [(i, value, len(values)) for i, value in enumerate(expected)]
    )


def test_query_can_be_planned_with_max_range_boundaries(spark, tiny_slices):
    df = spark.range(4 * ordered.MAX_CUTS).selectExpr("id % 2 AS team", "id")
    ranked = ordered.with_row_number(df, ["team"], "id")
    assert ranked.filter("position = id DIV 2 + 1").count() == 4 * ordered.MAX_CUTS


def test_range_bounds_split_only_the_skewed_group_with_near_equal_values(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS team", "0.5D + id * 1e-15D AS score"
    )
    sliced = ordered.RangeBounds(df, ["team"], "score").slices()
    sizes = collect_rows(sliced.groupBy("team", "_slice").count())
    assert max(size for _, _, size in sizes) < 8 * ordered.ROWS_PER_SLICE
    assert {team for team, slice_id, _ in sizes if slice_id is not None} == {-1}
