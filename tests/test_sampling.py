import math
from collections import Counter

import pytest

from staycast.operators import sampling
from staycast.plans.experiment import split_and_save_test_set
from staycast.plans.preparation import read_features
from staycast.queries import monitoring, preparation, scoring
from staycast.schema import QUANTITY_FEATURES
from tests.helpers import assert_rows_equal, collect_rows, table


def count_rows_by_split(split_df) -> Counter:
    return Counter(split for (split,) in collect_rows(split_df.select("split")))


@pytest.mark.parametrize(
    ("n", "held_out"), [(0, 0), (1, 1), (15, 3), (16, 4), (50_001, 10_001)]
)
def test_holdout_sizes_are_exact(spark, n, held_out):
    result = sampling.holdout_split(spark.range(n))
    assert count_rows_by_split(result) == Counter(
        validation=held_out, train=n - held_out
    )


@pytest.mark.parametrize(
    ("n", "train", "validation"), [(1, 0, 0), (90, 62, 19), (40_000, 28_000, 8_000)]
)
def test_three_way_sizes_are_exact(spark, n, train, validation):
    result = sampling.three_way_split(spark.range(n))
    assert count_rows_by_split(result) == Counter(
        train=train, validation=validation, test=n - train - validation
    )


def test_rank_bounds_separate_draws_differing_only_in_low_bits(spark):
    draws = [-(2**63), -2, -1, 0, 1, 2, 3, 2**63 - 1]
    df = table(spark, "_draw bigint", [(draw,) for draw in draws])
    bounds = sampling._bounds_at_ranks(df, range(df.count() + 1))
    assert [sum(draw <= bound for draw in draws) for bound in bounds] == list(range(9))


def test_split_preserves_rows_and_depends_only_on_data_and_seed(awkward):
    df = awkward.table("subscribers")
    split_df = sampling.holdout_split(df)
    assert_rows_equal(split_df.drop("split"), df)
    assert_rows_equal(
        sampling.holdout_split(df.repartition(5).sortWithinPartitions("state")),
        split_df,
    )
    assert Counter(collect_rows(sampling.holdout_split(df, seed=1))) != Counter(
        collect_rows(split_df)
    )


def test_duplicate_and_distinct_rows_have_equal_holdout_probability(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS user_id")
    holdout_rates = (
        sampling.holdout_split(df)
        .selectExpr(
            "floor(user_id / 30000) AS band", "int(split = 'validation') AS held_out"
        )
        .groupBy("band")
        .avg("held_out")
    )
    assert [rate for _, rate in collect_rows(holdout_rates)] == pytest.approx(
        [0.2] * 4, abs=0.012
    )


def test_holdout_query_labels_every_subscriber(awkward):
    result = preparation.holdout_split(awkward.spark, awkward.folder)
    assert_rows_equal(
        result.drop("split"), awkward.preprocessed().select("user_id", "churn")
    )
    assert count_rows_by_split(result) == Counter(train=134, validation=34)


def test_saves_test_split_as_feature_file(awkward, tmp_path):
    split_df = split_and_save_test_set(awkward.features(), str(tmp_path))
    stored = read_features(awkward.spark, str(tmp_path))
    assert_rows_equal(stored, split_df.where("split = 'test'").drop("split"))
    result = preparation.three_way_split(awkward.spark, awkward.folder)
    assert_rows_equal(result, split_df.select("user_id", "churn", "split"))


def test_sample_has_exact_size_and_complete_usage_aggregates(medium):
    sample = preparation.sample_exact(medium.spark, medium.folder)
    sample_counts = Counter(collect_rows(sample))
    assert sample_counts.total() == 1000
    assert sample_counts <= Counter(
        collect_rows(medium.preprocessed().select(sample.columns))
    )


def test_sample_of_small_table_returns_all_rows(awkward):
    sample = preparation.sample_exact(awkward.spark, awkward.folder)
    assert_rows_equal(sample, awkward.preprocessed().select(sample.columns))


def test_sample_is_deterministic_and_includes_duplicates_proportionally(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS user_id")
    sampled_rows = collect_rows(sampling.sample_rows(df))
    assert 280 < sampled_rows.count((-1,)) < 390
    assert_rows_equal(sampling.sample_rows(df.repartition(3)), sampled_rows)


def test_sampled_deciles_approximate_exact_deciles(medium):
    values = medium.features().toPandas()
    values["score"] = scoring.predict_probability(
        medium.spark, medium.folder
    ).toPandas()["prob"]
    edges = collect_rows(monitoring.sampled_baseline(medium.spark, medium.folder))
    assert sorted(row[:3] for row in edges) == sorted(
        (feature, decile, 1000)
        for feature in (*QUANTITY_FEATURES, "score")
        for decile in range(1, 10)
    )
    for feature, decile, _, edge in edges:
        assert (values[feature] == edge).any()
        assert (values[feature] < edge).mean() <= decile / 10 + 0.07
        assert (values[feature] <= edge).mean() >= decile / 10 - 0.07


def test_sampled_deciles_of_small_table_are_exact(awkward):
    values = awkward.features().toPandas()
    values["score"] = scoring.predict_probability(
        awkward.spark, awkward.folder
    ).toPandas()["prob"]
    n = len(values)
    expected = [
        (
            feature,
            decile,
            n,
            float(sorted(values[feature])[math.ceil(decile * n / 10) - 1]),
        )
        for feature in (*QUANTITY_FEATURES, "score")
        for decile in range(1, 10)
    ]
    assert_rows_equal(
        monitoring.sampled_baseline(awkward.spark, awkward.folder), expected
    )
