"""Query plan properties required for the jobs to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from staycast.model import TreeModel
from staycast.operators import (
    audit,
    boosting,
    categories,
    features,
    history,
    joins,
    sampling,
)
from staycast.operators.scoring import with_margin
from staycast.queries import evaluation, explanation, preparation, scoring, serving
from staycast.sources.scratch import materialize
from tests.helpers import assert_rows_equal, get_final_plan, count_shuffled_rows


@pytest.fixture
def skew_handling(configure):
    """Scale the adaptive query execution (AQE) skew thresholds down to the test data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": 32,
        }
    )


def test_usage_join_splits_skewed_partition_across_tasks(spark, skew_handling):
    subscribers = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) user_id", "hash(id) AS tag"
    )
    calls = spark.range(60_000).selectExpr(
        "id AS user_id", "'Day' AS call_type", "1D AS duration"
    )
    joined = features.join_usage(subscribers, features.aggregate_valid_usage(calls))
    assert "skew=true" in get_final_plan(joined)


@pytest.fixture
def shuffle_joins(configure):
    """Disable broadcast joins and AQE to get large-table plans without built-in skew handling."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        }
    )


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_joins_distribute_hot_key_across_partitions(spark, shuffle_joins):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 3).selectExpr("id AS key", "-id AS value")
    joined = joins.salted_join(df, lookup_df, ["key"], "id", "left")
    assert_rows_equal(joined, df.join(lookup_df, "key", "left"))
    with_counts = joins.with_group_aggregates(
        df, ["key"], "id", {"n": "count(*)"}, "n > 1"
    )
    assert_rows_equal(with_counts.groupBy("key", "n").count(), [(0, 15_000, 15_000)])
    assert (
        max(get_max_partition_share(joined), get_max_partition_share(with_counts)) < 0.2
    )


@pytest.mark.parametrize(
    ("busiest", "n_set_aside"), [("0", 0), ("-1", 40_000), ("NULL", 40_000)]
)
def test_hot_key_does_not_skew_call_audit(spark, shuffle_joins, busiest, n_set_aside):
    user_expr = f"if(id < 40000, {busiest}, id % 2000 + 1) AS user_id"
    columns = (
        "id",
        user_expr,
        "'Day' AS call_type",
        "1D AS duration",
        "DATE'2025-03-01' AS load_date",
    )
    calls = materialize(spark.range(44_000).selectExpr(*columns))
    by_caller = audit.outcomes_by_caller(calls, spark.range(1_901).toDF("user_id"))
    assert count_shuffled_rows(by_caller) < 10_000
    rejected = audit.get_rejected_calls(calls, materialize(by_caller))
    assert count_shuffled_rows(rejected) < n_set_aside + 3_000
    assert (
        rejected.count() == n_set_aside + 200
        and get_max_partition_share(rejected) < 0.2
    )
    assert (get_final_plan(by_caller) + get_final_plan(rejected)).count(
        "call_type:string"
    ) == 2


@pytest.mark.parametrize("busiest", ["0", "NULL"])
def test_gate_preaggregates_hot_key_before_joining_states(
    spark, shuffle_joins, busiest
):
    user_expr = f"if(id < 50000, {busiest}, id) AS user_id"
    predictions = spark.range(51_000).selectExpr(
        "'run' run_id", user_expr, "1 label", "id / 1e5 prob"
    )
    subscribers = spark.range(100).selectExpr("id AS user_id", "'CA' AS state")
    assert (
        count_shuffled_rows(history.evaluate_gate_by_state(predictions, subscribers))
        < 3_000
    )


def test_training_examples_need_no_shuffle_after_split(medium, monkeypatch):
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", (100, 100))
    monkeypatch.setattr(boosting, "checkpoint", lambda df: df)
    df, sizes = sampling.holdout_split_with_counts(medium.features())
    examples = boosting.prepare_training_examples(
        df.filter("split = 'train'"), n_rows=sizes["train"]
    )
    assert "Exchange" not in get_final_plan(examples)
    assert (
        examples.count() == sizes["train"] and get_max_partition_share(examples) < 0.15
    )


def test_vocabulary_join_splits_skewed_partition_across_tasks(spark, skew_handling):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS code", "hash(id) AS tag"
    )
    vocabulary = materialize(categories.build_vocabulary(df, ["code"]))
    assert "skew=true" in get_final_plan(
        categories.one_hot_arrays(df, vocabulary, {"code": 40})
    )


def test_usage_pivot_shuffles_once_after_partial_aggregation(small):
    plan = get_final_plan(preparation.usage_pivot(small.spark, small.folder))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


def test_scoring_uses_column_pruning_and_predicate_pushdown(small):
    plan = get_final_plan(scoring.predict_probability(small.spark, small.folder))
    assert "ReadSchema: struct<user_id:bigint,call_type:string,duration:double>" in plan
    assert re.search(r"PushedFilters: .*In\(call_type", plan)


@pytest.mark.parametrize("query", [scoring.expected_leavers, serving.shadow_scoring])
def test_all_models_score_in_one_columnar_pass(awkward, query):
    plan = get_final_plan(query(awkward.spark, awkward.folder))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython")
    assert plan.count("ArrowEvalPython [add_up_trees") == 1


def test_scoring_scales_to_a_thousand_trees(small):
    model = small.model()
    large_model = TreeModel(dict(enumerate(list(model.trees.values()) * 10)))
    assert_rows_equal(
        with_margin(small.features(), large_model).select("margin"),
        with_margin(small.features(), model).selectExpr("10 * margin"),
    )


def test_each_request_is_parsed_once(small):
    assert (
        get_final_plan(serving.shadow_scoring(small.spark, small.folder)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [explanation.shap_values, explanation.global_importance, explanation.reason_codes],
)
def test_shap_values_are_computed_once_per_row(awkward, query):
    assert (
        get_final_plan(query(awkward.spark, awkward.folder)).count("ArrowEvalPython")
        == 1
    )


def test_top_risk_by_state_applies_group_limit_before_shuffle(awkward):
    plan = get_final_plan(scoring.top_risk_by_state(awkward.spark, awkward.folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("query", [evaluation.roc_auc, evaluation.roc_curve])
def test_scores_are_sorted_only_within_range_partitions(awkward, tiny_slices, query):
    plan = get_final_plan(query(awkward.spark, awkward.folder))
    windows = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    assert windows and all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|NestedLoop|Cartesian|from_json", plan)
