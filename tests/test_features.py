import math

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from staycast.operators import features
from staycast.plans import wide_tables
from staycast.schema import FEATURE_FILE_SCHEMA, FEATURES
from tests.helpers import assert_rows_equal, collect_rows, table

CALLS_SCHEMA = "user_id bigint, call_type string, duration double"
CATEGORIES_SCHEMA = "id int, state string, area_code int"


def test_feature_layout():
    assert len(FEATURES) == 66
    assert FEATURES[3:6] == ("CustServ_Calls", "Day_Mins", "Day_Calls")
    assert (FEATURES[12], FEATURES[15], FEATURES[-1]) == (
        "Area_Code=408",
        "State=AK",
        "State=WY",
    )


def test_usage_counts_only_known_call_types_with_finite_durations(spark):
    subscribers = [
        (user_id, None, None, "yes", "Yes", None, 2, None)
        for user_id in (0, 1, 1, 2, 3)
    ]
    calls = [
        (1, "Day", 1.5),
        (1, "Day", None),
        (2, "day", 3.0),
        (3, "Day", math.nan),
        (3, "Day", math.inf),
        (3, "Day", -2.0),
        (9, "Day", 1.0),
        (None, "Day", 1.0),
    ]
    result_df = features.preprocess(
        table(spark, "subscribers", subscribers), table(spark, CALLS_SCHEMA, calls)
    )
    assert_rows_equal(
        result_df.select("user_id", "day_mins", "day_calls"),
        [(0, 0.0, 0), (1, 1.5, 1), (1, 1.5, 1), (2, 0.0, 0), (3, -2.0, 1)],
    )
    assert set(collect_rows(result_df.select(result_df.columns[1:8]))) == {
        (None, 0, 1, 0, 0, 2, 0)
    }
    assert features.build_feature_table(result_df).dtypes == list(
        FEATURE_FILE_SCHEMA.items()
    )


def test_one_hot_supports_custom_categories_and_separator(spark):
    df = table(spark, "plan string", [("it's",), ("b",), ("B",), (None,)])
    encoded_df = features.one_hot(df, {"plan": ["it's", "b"]}, separator="_").drop(
        "plan"
    )
    assert encoded_df.columns == ["plan_it's", "plan_b"]
    assert_rows_equal(encoded_df, [(1, 0), (0, 1), (0, 0), (0, 0)])


def test_one_hot_job_writes_indicators_and_column_mapping(spark, tmp_path):
    rows = [(1, "ca", 1000), (2, "CA", 99), (3, None, None)]
    wide_tables.one_hot_job(table(spark, CATEGORIES_SCHEMA, rows), str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/table")
    assert stored_df.columns == [
        "id",
        "state_1",
        "state_2",
        "area_code_1",
        "area_code_2",
    ]
    assert_rows_equal(stored_df, [(1, 0, 1, 0, 1), (2, 1, 0, 1, 0), (3, 0, 0, 0, 0)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/legend").selectExpr(
            "value", "explode(wide_columns)"
        ),
        [
            ("CA", "state_1"),
            ("ca", "state_2"),
            ("99", "area_code_1"),
            ("1000", "area_code_2"),
        ],
    )


def test_empty_vocabulary_produces_empty_arrays(spark, tmp_path):
    df = table(spark, CATEGORIES_SCHEMA, [(1, None, 5)])
    assert_rows_equal(wide_tables.one_hot_job(df, str(tmp_path)), [(1, [], [1])])


@pytest.mark.parametrize("n_values", [1_001, 3_000])
def test_wide_tables_store_columns_for_every_distinct_value(spark, tmp_path, n_values):
    def assert_wide_table(
        path: str, n_columns: int, category: str, key_col: str, expected: tuple
    ):
        stored_table = pq.read_table(f"{path}/table")
        column_mapping = dict(
            collect_rows(
                spark.read.parquet(f"{path}/legend").select("value", "wide_columns")
            )
        )
        column_names = [name for columns in column_mapping.values() for name in columns]
        assert len(column_names) == n_columns and sorted(column_names) == sorted(
            stored_table.column_names[1:]
        )
        (row,) = stored_table.filter(pc.field(key_col) == n_values - 1).to_pylist()
        assert tuple(row[name] for name in column_mapping[category]) == expected

    values_df = spark.range(n_values, numPartitions=1)
    wide_tables.one_hot_job(
        values_df.selectExpr("id", "id AS code"), f"{tmp_path}/codes", ["code"]
    )
    assert_wide_table(f"{tmp_path}/codes", n_values, str(n_values - 1), "id", (1,))
    calls_df = values_df.selectExpr(
        f"{n_values - 1}L user_id", "string(id) call_type", "id / 1 duration"
    )
    (row,) = wide_tables.wide_usage_job(calls_df, f"{tmp_path}/usage").collect()
    assert_wide_table(f"{tmp_path}/usage", 2 * n_values, "999", "user_id", (999.0, 1))
    assert sorted(row.mins) == list(range(n_values))
