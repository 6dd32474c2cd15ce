"""Sketch estimates match exact results within their documented error bounds."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from staycast.operators import curves, sketches
from staycast.queries import exploration
from staycast.queries.dataset import Dataset
from staycast.schema import CALL_TYPES
from tests.helpers import assert_rows_equal, get_final_plan, collect_rows, table


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> Dataset:
    """Build calls whose caller cardinality exceeds sketch capacity; one user makes a third."""
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("crowded")))
    spark.range(240_000, numPartitions=8).selectExpr(
        """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 307 = 0 THEN -2 WHEN id % 701 = 0 THEN -3
            WHEN id % 50 != 1 THEN id % 90001 END AS user_id""",
        "if(id % 5 = 0, 'Eve', 'Day') AS call_type",
        "if(id % 97 = 0, double('nan'), exp(randn(1))) AS duration",
        "timestamp(NULL) AS started_at",
        "date_add(DATE '2025-03-01', int(id % 4 * 3)) AS load_date",
    ).write.parquet(dataset.path("calls"))
    return dataset


@pytest.fixture(
    params=[("awkward", 1_000), ("crowded", 1_000), ("crowded", 3)], ids=str
)
def data(request, monkeypatch, configure) -> Dataset:
    """Return a dataset whose partial sketches merge in one group or several of unequal size."""
    name, tasks_per_bundle = request.param
    monkeypatch.setattr(sketches, "TASKS_PER_BUNDLE", tasks_per_bundle)
    configure({"spark.sql.files.minPartitionNum": 8})
    return request.getfixturevalue(name)


def test_duration_quantiles(data):
    calls = data.table("calls", ["call_type", "duration"]).toArrow().to_pandas()
    calls = calls[calls["call_type"].isin(CALL_TYPES) & np.isfinite(calls["duration"])]
    result = collect_rows(
        exploration.approx_duration_quantiles(data.spark, data.folder)
    )
    assert len(result) == 5 * calls["call_type"].nunique()
    for call_type, percentile, n, estimate in result:
        durations = calls["duration"][calls["call_type"] == call_type]
        assert n == len(durations) and (durations == estimate).any()
        assert (durations < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (durations <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_distinct_callers(data):
    calls = collect_rows(data.table("calls", ["load_date", "user_id"]))
    result = collect_rows(exploration.approx_distinct_callers(data.spark, data.folder))
    assert {row[0]: row[1] for row in result} == Counter(day for day, _ in calls)
    for end_date, _, *estimates in result:
        for estimate, start_date in zip(
            estimates, (end_date, end_date - timedelta(days=6))
        ):
            callers = {user for day, user in calls if start_date <= day <= end_date} - {
                None
            }
            assert estimate == pytest.approx(len(callers), rel=0.03)


def test_duplicate_rows_do_not_change_distinct_caller_counts(crowded):
    calls = crowded.table("calls")
    result = sketches.distinct_callers(calls.union(calls).repartition(3))
    assert_rows_equal(
        result.drop("n_calls"), sketches.distinct_callers(calls).drop("n_calls")
    )


def test_heavy_callers(data):
    counts = Counter(
        user for (user,) in collect_rows(data.table("calls", ["user_id"]).dropna())
    )
    total = counts.total()
    result = collect_rows(exploration.approx_heavy_callers(data.spark, data.folder))
    assert {user for user, n in counts.items() if n > 0.002 * total} <= {
        row[0] for row in result
    }
    for user, estimate, n_total in result:
        assert n_total == total and counts[user] >= 0.001 * total
        assert abs(estimate - counts[user]) <= 0.001 * total


def test_auc_bounds_hold_when_merge_groups_differ_in_scores_and_size(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_BUNDLE", 3)
    predictions = spark.range(70_000, numPartitions=7).selectExpr(
        "id % 3 AS run_id",
        "int(id > 30000 AND pmod(hash(id), 90000) < id) AS label",
        "round(if(run_id = 0, 70000 - id, id) / 7e4, 2) AS prob",
    )
    exact_auc = dict(
        curves.quality(predictions, ["run_id"]).select("run_id", "roc_auc").collect()
    )
    result = sketches.roc_auc_bounds(predictions, ["run_id"]).collect()
    assert sum(run.n_rows for run in result) == 70_000 and len(result) == 3
    for run in result:
        assert (
            run.auc_low <= exact_auc[run.run_id] <= run.auc_high <= run.auc_low + 0.01
        )


def test_sketch_prunes_columns_and_preserves_scan_parallelism(crowded):
    plan = get_final_plan(sketches.heavy_callers(crowded.table("calls")))
    assert "ReadSchema: struct<user_id:bigint>" in plan and "Coalesce " not in plan


def test_empty_input_returns_no_estimates(spark):
    empty_df = table(spark, "calls", [])
    for sketch in (
        sketches.duration_quantiles,
        sketches.distinct_callers,
        sketches.heavy_callers,
    ):
        assert_rows_equal(sketch(empty_df), [])
