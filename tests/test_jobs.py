"""Tests for batch job outputs, failure handling, restarts and idempotency."""

from datetime import date
from pathlib import Path

import pytest

from staycast import cli
from staycast.plans import (
    backfill,
    batch_scoring,
    chains,
    incremental,
    release,
    reports,
)
from staycast.plans.chains import Stage, run_stages
from staycast.plans.preparation import features_job, preprocess_job, read_features
from staycast.queries.scoring import SCORE_ACTIVE_SQL
from staycast.sources.editions import publishing
from staycast.sources.files import write_parquet
from staycast.sources.keyed import VersionedKeyedTable
from staycast.sources.ledger import CommitLog
from staycast.sources.models import load_model
from tests.awkward_data import START, write_file
from tests.helpers import assert_matches_sql, assert_rows_equal, outage, collect_rows


class FlakyJob:
    """A job that fails a given number of times before it succeeds."""

    def __init__(self, failures: int = 0):
        self.failures, self.attempts = failures, 0

    def __call__(self):
        self.attempts += 1
        if self.attempts <= self.failures:
            raise OSError("made-up outage")


def make_stages(tmp_path, *jobs):
    return [Stage(f"stage {i}", job, f"{tmp_path}/{i}") for i, job in enumerate(jobs)]


def test_run_fails_after_two_stage_retries(spark, tmp_path):
    jobs = FlakyJob(2), FlakyJob(3), FlakyJob()
    with pytest.raises(OSError):
        run_stages(spark, make_stages(tmp_path, *jobs))
    assert [job.attempts for job in jobs] == [3, 3, 0]


def test_same_run_id_resumes_and_new_run_id_reruns_all_stages(spark, tmp_path):
    jobs = FlakyJob(), FlakyJob(3), FlakyJob()
    with pytest.raises(OSError):
        run_stages(spark, make_stages(tmp_path, *jobs), "monday")
    run_stages(spark, make_stages(tmp_path, *jobs), "monday")
    assert [job.attempts for job in jobs] == [1, 4, 1]
    run_stages(spark, make_stages(tmp_path, *jobs), "tuesday")
    assert [job.attempts for job in jobs] == [2, 5, 2]


def test_scoring_pipeline_ignores_uncommitted_output(spark, awkward, tmp_path):
    features_path = tmp_path / "features"
    scores_path = tmp_path / "scores"
    with pytest.raises(OSError), publishing(
        spark, str(features_path), "feature-table"
    ) as output_dir:
        Path(output_dir).mkdir()
        # Deliberately truncated to simulate a partial write.
        Path(output_dir, "part-0.csv").write_text("Intl_Plan,VMail")
        outage()
    scoring_args = (
        str(features_path),
        awkward.path("model_nodes"),
        str(scores_path),
        "current",
    )
    with pytest.raises(FileNotFoundError):
        batch_scoring.scoring_job(spark, *scoring_args)

    paths = (
        awkward.path("subscribers"),
        awkward.path("calls"),
        f"{tmp_path}/preprocessed",
    )
    first_run_rows = collect_rows(chains.score_from_raw(spark, *paths, *scoring_args))
    assert_rows_equal(
        chains.score_from_raw(spark, *paths, *scoring_args), first_run_rows
    )
    stored_df = batch_scoring.read_scores(spark, str(scores_path))
    assert_matches_sql(stored_df, SCORE_ACTIVE_SQL, awkward.folder)
    assert stored_df.count() == batch_scoring.scoring_job(spark, *scoring_args)
    assert {part.read_text().split()[0] for part in scores_path.glob("*/part-*")} == {
        "User_id,Prob"
    }
    assert {part.suffixes[-2] for part in tmp_path.glob("preprocessed/*/part-*")} == {
        ".gz"
    }


def test_rerun_commits_atomically_and_preserves_existing_files(
    spark, awkward, tmp_path, monkeypatch
):
    preprocessed_path, features_path, subset_path = (
        f"{tmp_path}/{name}" for name in ("pre", "features", "few")
    )
    write_parquet(awkward.table("subscribers").limit(5), subset_path)
    preprocess_job(
        spark, awkward.path("subscribers"), awkward.path("calls"), preprocessed_path
    )
    snapshot_df = features_job(spark, preprocessed_path, features_path)
    files_before = set(tmp_path.rglob("*"))

    preprocess_job(spark, subset_path, awkward.path("calls"), preprocessed_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "append", outage)
        features_job(spark, preprocessed_path, features_path)
    assert read_features(spark, features_path).count() == 168

    features_job(spark, preprocessed_path, features_path)
    assert (read_features(spark, features_path).count(), snapshot_df.count()) == (
        5,
        168,
    )
    assert files_before < set(tmp_path.rglob("*"))


def test_job_refuses_to_overwrite_input(spark, awkward, tmp_path):
    stored_df = write_parquet(awkward.table("subscribers"), str(tmp_path))
    with pytest.raises(ValueError, match="must not replace"):
        preprocess_job(spark, str(tmp_path), awkward.path("calls"), f"{tmp_path}/")
    assert stored_df.count() == 168


def test_incremental_loads_apply_exactly_once_despite_crashes_and_gaps(
    spark, awkward, tmp_path, monkeypatch
):
    paths = (
        awkward.path("subscribers"),
        awkward.path("calls"),
        awkward.path("model_nodes"),
    )

    def run_incremental_load(day: int):
        return incremental.delivery_job(
            spark, *paths, str(tmp_path), "current", date(2025, 3, day)
        )

    run_incremental_load(4)
    original_upsert = VersionedKeyedTable.upsert

    def fail_on_scores_upsert(table, rows, version):
        if table.path.endswith("scores"):
            raise OSError("made-up outage")
        return original_upsert(table, rows, version)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedKeyedTable, "upsert", fail_on_scores_upsert)
        run_incremental_load(8)
    run_incremental_load(12)
    load_result = collect_rows(run_incremental_load(20))
    assert_rows_equal(run_incremental_load(20), load_result)
    score_table = incremental.score_table(spark, str(tmp_path))
    assert_matches_sql(
        score_table.read().select("user_id", "prob"), SCORE_ACTIVE_SQL, awkward.folder
    )
    upserted_df = score_table.changes(date(2025, 3, 20).toordinal()).select("user_id")
    assert_rows_equal(
        upserted_df,
        [(user_id,) for user_id, is_updated, *_ in load_result if is_updated],
    )
    with pytest.raises(ValueError, match="already past"):
        run_incremental_load(15)


def test_rejected_calls_are_stored_with_outcome(spark, awkward, tmp_path):
    calls_df = awkward.table("calls")
    totals_df = reports.account_for_calls(
        calls_df, awkward.table("subscribers"), str(tmp_path)
    )
    stored_df = spark.read.parquet(str(tmp_path))
    assert stored_df.columns == [*calls_df.columns, "outcome"]
    rejected_counts_df = totals_df.filter("outcome != 'used'").drop("mins")
    assert_rows_equal(
        stored_df.groupBy("load_date", "outcome").count(), rejected_counts_df
    )


def test_workflows_without_successful_runs_are_reported(
    spark, awkward, tmp_path, caplog
):
    runs_df = awkward.table("training_runs")
    successful_df = reports.find_latest_models(runs_df, str(tmp_path)).select(
        "workflow_id"
    )
    unsuccessful_df = spark.read.parquet(str(tmp_path)).select("workflow_id")
    assert_rows_equal(
        successful_df.union(unsuccessful_df), runs_df.select("workflow_id").distinct()
    )
    assert f"{unsuccessful_df.count()} workflows have no successful run" in caplog.text


def test_release_requires_latest_model_to_meet_quality_thresholds(
    spark, awkward, tmp_path
):
    perfect_run_id, weak_run_id = "run-34", "run-35"
    runs = [
        (perfect_run_id, "good"),
        (perfect_run_id, "got worse"),
        (weak_run_id, "got worse"),
    ]
    rows = [
        (run_id, workflow, "Succeeded", START, START, f"of {run_id}", None)
        for run_id, workflow in runs
    ]
    write_file(tmp_path / "runs.parquet", "training_runs", rows)
    paths = f"{tmp_path}/runs.parquet", awkward.path("run_predictions")
    assert release.approve_release(spark, *paths, "good") == f"of {perfect_run_id}"
    for workflow, reason in [
        ("got worse", "too weak"),
        ("unknown", "no successful run"),
    ]:
        with pytest.raises(release.ReleaseGateError, match=reason):
            release.approve_release(spark, *paths, workflow)


@pytest.fixture
def run_command(spark):
    def run(command: str, **options) -> None:
        flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        cli.main([command, *flags])

    return run


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_cli_prints_help_for_every_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"staycast {command}" in capsys.readouterr().out


def test_cli_trains_scores_and_monitors_drift(spark, awkward, tmp_path, run_command):
    features_path = f"{tmp_path}/features"
    model_path = f"{tmp_path}/run/model"
    run_command(
        "train-from-raw",
        subscribers_path=awkward.path("subscribers"),
        calls_path=awkward.path("calls"),
        preprocessed_path=f"{tmp_path}/preprocessed",
        features_path=features_path,
        output_path=f"{tmp_path}/run",
        n_estimators=2,
        run_id="first",
    )
    assert len(load_model(spark, model_path).trees) == 2
    run_command(
        "score",
        features_path=features_path,
        model_path=model_path,
        scores_path=f"{tmp_path}/scores",
    )
    assert batch_scoring.read_scores(spark, f"{tmp_path}/scores").count() == 140
    run_command(
        "watch-drift",
        requests_path=awkward.path("score_requests"),
        model_path=model_path,
        baseline_path=f"{tmp_path}/run/baseline",
        output_path=f"{tmp_path}/drift",
    )
    assert list(tmp_path.glob("drift/changes-*/_SUCCESS"))


def test_cli_writes_query_results(spark, awkward, tmp_path, run_command):
    run_command(
        "query", name="row_count", data_dir=awkward.folder, output_path=tmp_path
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(168, 140)])


def test_cli_writes_side_outputs(spark, awkward, tmp_path, run_command):
    calls_option, subscribers_option = (
        {f"{name}_path": awkward.path(name)} for name in ("calls", "subscribers")
    )
    runs_path = awkward.path("training_runs")
    run_command(
        "account-for-calls",
        **calls_option,
        **subscribers_option,
        set_aside_path=tmp_path / "aside",
    )
    run_command("one-hot", **subscribers_option, output_path=tmp_path / "codes")
    run_command("wide-usage", **calls_option, output_path=tmp_path / "usage")
    run_command(
        "latest-models", runs_path=runs_path, unsuccessful_path=tmp_path / "failing"
    )
    for name in ("aside", "codes/table", "usage/table", "failing"):
        assert not spark.read.parquet(f"{tmp_path}/{name}").isEmpty()


def test_backfill_overwrites_only_requested_date_partitions(spark, awkward, tmp_path):
    def run_backfill(model_id: str, *dates: date) -> list[tuple]:
        paths = (
            awkward.path("subscribers"),
            awkward.path("calls"),
            awkward.path("model_nodes"),
        )
        return collect_rows(
            backfill.backfill_job(spark, *paths, str(tmp_path), model_id, dates)
        )

    day = date(2025, 3, 8)
    full_history = run_backfill("current")
    changed_dates = {
        row[0] for row in set(run_backfill("candidate", day)) ^ set(full_history)
    }
    assert changed_dates == {day}
    assert_rows_equal(run_backfill("current", day), full_history)
    partition_df = backfill.read_score_history(spark, str(tmp_path), [day])
    assert_rows_equal(partition_df, [row for row in full_history if row[0] == day])
    assert {Path(name).parent.name for name in partition_df.inputFiles()} == {
        f"day={day}"
    }


def test_backfill_without_subscribers_clears_date_partition(spark, awkward, tmp_path):
    empty_path = f"{tmp_path}/nobody.parquet"
    history_path = f"{tmp_path}/history"
    day = date(2025, 3, 8)
    write_file(Path(empty_path), "subscribers", [])
    common_args = (
        awkward.path("calls"),
        awkward.path("model_nodes"),
        history_path,
        "current",
    )
    with pytest.raises(FileNotFoundError):
        backfill.read_score_history(spark, history_path)
    full_history = collect_rows(
        backfill.backfill_job(spark, awkward.path("subscribers"), *common_args)
    )
    remaining_rows = [row for row in full_history if row[0] != day]
    assert len(remaining_rows) < len(full_history)
    assert_rows_equal(
        backfill.backfill_job(spark, empty_path, *common_args, [day]), remaining_rows
    )
    assert_rows_equal(backfill.read_score_history(spark, history_path, [day]), [])
