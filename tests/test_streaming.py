"""Streaming results match batch results regardless of micro-batching, failures and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staycast.plans import incremental
from staycast.plans.baseline import baseline_job
from staycast.plans.incremental import score_table, usage_table
from staycast.queries.catalog import all_queries, sql_definition
from staycast.queries.serving import json_records
from staycast.sources.models import save_model
from staycast.streaming import monitors, serving, usage
from staycast.streaming.runtime import TriggerConfig
from tests import awkward_data
from tests.helpers import assert_matches_sql, assert_rows_equal, collect_rows

# Query name -> (start function, input tables in argument order, output reader).
JOBS = {
    "stream_scoring": (
        serving.start_scoring,
        "score_requests model_nodes",
        serving.read_replies,
    ),
    "prediction_log": (
        serving.start_prediction_log,
        "score_requests model_nodes",
        serving.read_prediction_log,
    ),
    "live_distributions": (
        monitors.start_distributions,
        "score_requests model_nodes baseline",
        lambda *args: monitors.open_distributions_table(*args).read(),
    ),
    "stream_daily_drift": (
        monitors.start_daily_drift,
        "score_requests model_nodes baseline",
        lambda *args: monitors.open_daily_drift_table(*args).read(),
    ),
    "stream_hourly_traffic": (
        monitors.start_hourly_traffic,
        "score_requests model_nodes",
        lambda *args: monitors.open_hourly_traffic_table(*args).read(),
    ),
    "stream_usage_upsert": (
        usage.start_usage,
        "calls",
        lambda *args: usage_table(*args).read(),
    ),
    "stream_rescoring": (
        usage.start_rescoring,
        "subscribers calls model_nodes",
        lambda *args: score_table(*args).read().drop("account"),
    ),
    "stream_daily_usage": (
        usage.start_daily_usage,
        "calls",
        lambda *args: usage.open_daily_usage_table(*args).read(),
    ),
}


@pytest.fixture(scope="module")
def baseline_path(awkward, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("baseline"))
    baseline_job(awkward.features(), awkward.model(), path)
    return path


def write_input_batch(input_dir, table: str, batch_index: int) -> None:
    """Atomically write one third of a table's shuffled rows to the input directory."""
    rows = awkward_data.build_tables()[table]
    random.Random(0).shuffle(rows)
    awkward_data.write_file(
        input_dir / f".{batch_index}.parquet", table, rows[batch_index::3]
    )
    (input_dir / f".{batch_index}.parquet").rename(input_dir / f"{batch_index}.parquet")


@pytest.mark.parametrize("name", JOBS)
def test_crash_recovery_is_exactly_once(spark, awkward, baseline_path, tmp_path, name):
    start_job, inputs, read_output = JOBS[name]
    source_table = "calls" if "calls" in inputs else "score_requests"
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    path_overrides = {source_table: str(input_dir), "baseline": baseline_path}
    paths = [
        path_overrides.get(table) or awkward.path(table) for table in inputs.split()
    ]
    model_kwargs = {"model_name": "current"} if "model_nodes" in inputs else {}

    def run_stream() -> None:
        start_job(
            spark,
            *paths,
            str(output_dir),
            pace=TriggerConfig(files_per_batch=1),
            **model_kwargs,
        ).awaitTermination()

    write_input_batch(input_dir, source_table, 0)
    write_input_batch(input_dir, source_table, 1)
    run_stream()
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    commits = list(output_dir.rglob("_checkpoint/commits/*1*"))
    assert commits
    for commit in commits:
        commit.unlink()
    write_input_batch(input_dir, source_table, 2)
    os.utime(input_dir / "2.parquet", (10**9, 10**9))
    run_stream()
    expected_sql = sql_definition(all_queries()[name])
    assert_matches_sql(
        read_output(spark, str(output_dir)), expected_sql, awkward.folder
    )


def test_rejected_requests_are_stored_with_body_and_error(spark, awkward, tmp_path):
    paths = awkward.path("score_requests"), awkward.path("model_nodes"), str(tmp_path)
    serving.start_scoring(spark, *paths, "current").awaitTermination()
    errors_df = (
        json_records(spark, awkward.folder)
        .select("request_id", "error")
        .dropna()
        .distinct()
    )
    expected_df = awkward.table("score_requests").join(errors_df, "request_id")
    assert_rows_equal(serving.read_rejected_requests(spark, str(tmp_path)), expected_df)


def test_requests_are_deduplicated_before_the_state_store(spark, awkward, tmp_path):
    duplicates = [
        (1, "web", awkward_data.START, awkward_data.make_request_body())
    ] * 5000
    awkward_data.write_file(tmp_path / "flood.parquet", "score_requests", duplicates)
    paths = (
        f"{tmp_path}/flood.parquet",
        awkward.path("model_nodes"),
        f"{tmp_path}/output",
    )
    query = monitors.start_hourly_traffic(spark, *paths, "current")
    query.awaitTermination()
    assert_rows_equal(
        monitors.open_hourly_traffic_table(spark, paths[2]).read().select("n_requests"),
        [(1,)],
    )
    (dedupe_op,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert (
        dedupe_op.customMetrics["numDroppedDuplicateRows"]
        < spark.sparkContext.defaultParallelism
    )
    assert any(name.startswith("rocksdb") for name in dedupe_op.customMetrics)


def test_distributions_can_be_read_while_the_stream_runs(
    spark, awkward, baseline_path, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    input_dir.mkdir()

    def count_requests() -> int:
        counts_df = monitors.open_distributions_table(spark, output_dir).read()
        (total,) = {
            n for _, n in collect_rows(counts_df.groupBy("feature").sum("n_requests"))
        }
        return total

    paths = str(input_dir), awkward.path("model_nodes"), baseline_path, output_dir
    query = monitors.start_distributions(
        spark, *paths, "current", TriggerConfig("100 milliseconds")
    )
    try:
        totals = [count_requests()]
        for batch_index in range(2):
            write_input_batch(input_dir, "score_requests", batch_index)
            query.processAllAvailable()
            totals.append(count_requests())
        assert query.isActive and 0 == totals[0] < totals[1] < totals[2]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "name", ["live_distributions", "stream_daily_drift", "stream_rescoring"]
)
def test_restart_reuses_original_model_and_baseline(spark, awkward, tmp_path, name):
    start_job, inputs, read_output = JOBS[name]
    source_table = "calls" if "calls" in inputs else "score_requests"
    path_overrides = {
        table: f"{tmp_path}/{table}"
        for table in (source_table, "model_nodes", "baseline")
    }
    paths = [
        path_overrides.get(table) or awkward.path(table) for table in inputs.split()
    ]
    for model_name, n_rows, batch_indices in [
        ("current", 1_000, [0]),
        ("candidate", 3, [1, 2]),
    ]:
        save_model(spark, awkward.model(model_name), path_overrides["model_nodes"])
        baseline_job(
            awkward.features().limit(n_rows),
            awkward.model(model_name),
            path_overrides["baseline"],
        )
        for batch_index in batch_indices:
            write_input_batch(tmp_path / source_table, source_table, batch_index)
        start_job(spark, *paths, f"{tmp_path}/output").awaitTermination()
    expected_sql = sql_definition(all_queries()[name])
    assert_matches_sql(
        read_output(spark, f"{tmp_path}/output"), expected_sql, awkward.folder
    )


def test_rescoring_matches_batch_with_bucketed_subscribers(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "ROWS_PER_BUCKET", 10)
    calls = awkward_data.build_tables()["calls"]
    for batch_index, rows in enumerate([calls[2:], calls[:2]]):
        awkward_data.write_file(
            tmp_path / "inbox" / f"{batch_index}.parquet", "calls", rows
        )
    paths = (
        awkward.path("subscribers"),
        f"{tmp_path}/inbox",
        awkward.path("model_nodes"),
    )
    output_dir = f"{tmp_path}/output"
    trigger = TriggerConfig(files_per_batch=1)
    usage.start_rescoring(
        spark, *paths, output_dir, "current", trigger
    ).awaitTermination()
    scores_df = score_table(spark, output_dir).read().drop("account")
    assert_matches_sql(
        scores_df, sql_definition(all_queries()["stream_rescoring"]), awkward.folder
    )


def test_new_file_with_renamed_column_fails_the_stream(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    write_input_batch(input_dir, "calls", 0)
    usage.start_usage(spark, str(input_dir), output_dir).awaitTermination()
    rows_before = collect_rows(usage_table(spark, output_dir).read())
    renamed_table = pq.read_table(input_dir / "0.parquet").rename_columns(
        {"duration": "minutes"}
    )
    pq.write_table(renamed_table, input_dir / "1.parquet")
    with pytest.raises(StreamingQueryException, match="lacks the column duration"):
        usage.start_usage(spark, str(input_dir), output_dir).awaitTermination()
    assert_rows_equal(usage_table(spark, output_dir).read(), rows_before)


def test_requests_exceeding_fast_parser_limits_are_scored(spark, awkward, tmp_path):
    bodies = enumerate(awkward_data.BODIES_EXCEEDING_PARSER_LIMITS)
    requests = [
        (request_id, "web", awkward_data.START, body) for request_id, body in bodies
    ]
    awkward_data.write_file(tmp_path / "requests.parquet", "score_requests", requests)
    paths = (
        f"{tmp_path}/requests.parquet",
        awkward.path("model_nodes"),
        f"{tmp_path}/output",
    )
    serving.start_scoring(spark, *paths, "current").awaitTermination()
    assert serving.read_replies(spark, paths[2]).dropna().count() == len(requests)
