"""Recording training runs in the run history: appended rows, failure handling and reruns."""

from datetime import timedelta

import pytest

from staycast.operators.boosting import BoostingParams
from staycast.plans import recorded_runs, release
from staycast.plans.baseline import load_baseline
from staycast.queries import training as queries
from staycast.queries.releases import RELEASE_GATE_SQL, latest_successful
from staycast.sources.files import write_csv
from staycast.sources.history import METRICS, PREDICTIONS, RUNS, RunHistory
from tests.awkward_data import START, write_file
from tests.helpers import assert_matches_sql, assert_rows_equal, outage, collect_rows

FAST_PARAMS = BoostingParams(n_estimators=2)

# The successful "weekly" run is timestamped a century ahead to simulate clock skew.
EARLIER_RUNS = [
    (
        "old",
        "weekly",
        "Succeeded",
        START,
        START + timedelta(days=36_500),
        "../a b",
        None,
    ),
    ("bare", "forgetful", "Succeeded", START, START, None, None),
    ("lost", "hopeless", "Failed", START, START, None, None),
]


@pytest.fixture(scope="module")
def features_path(awkward, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("features"))
    write_csv(awkward.features(), path)
    return path


@pytest.fixture
def history(spark, awkward, tmp_path) -> RunHistory:
    write_file(tmp_path / "runs.parquet", RUNS, EARLIER_RUNS)
    paths = f"{tmp_path}/runs.parquet", awkward.path(PREDICTIONS), f"{tmp_path}/history"
    recorded_runs.open_history(spark, *paths)
    return recorded_runs.open_history(spark, *paths)


@pytest.fixture
def train(spark, features_path, history):
    def run_training(run_id: str, **options) -> str:
        args = spark, features_path, history.path, "weekly", run_id, FAST_PARAMS
        return recorded_runs.train_and_record(*args, **options)

    return run_training


def test_interrupted_run_resumes_without_duplicates(
    spark, awkward, history, train, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(recorded_runs, "_run_row", outage)
        train("new")
    assert history.latest_success("weekly").run_id == "old"

    monkeypatch.setattr(recorded_runs, "write_run", outage)
    artefact_id = train("new")
    assert train("new") == history.latest_success("weekly").artefact_id == artefact_id
    runs = history.table(RUNS)
    predictions = history.table(PREDICTIONS)
    assert_rows_equal(runs.filter("entity_id != 'new'"), EARLIER_RUNS)
    assert_rows_equal(
        runs.filter("entity_id = 'new'").select("params.*"), [(0.05, 10, 2)]
    )
    assert_rows_equal(predictions.filter("run_id != 'new'"), awkward.table(PREDICTIONS))
    assert predictions.filter("run_id = 'new'").count() == 34
    assert_rows_equal(history.table(METRICS).select("run_id", "n_rows"), [("new", 34)])
    assert len(history.model(artefact_id).trees) == 2
    assert (
        len(
            load_baseline(spark, f"{history.artefact_path(artefact_id)}/baseline").edges
        )
        == 67
    )
    table_paths = (f"{history.path}/{name}.parquet" for name in (RUNS, PREDICTIONS))
    with pytest.raises(release.ReleaseGateError, match=f"{artefact_id} is too weak"):
        release.approve_release(spark, *table_paths, "weekly")


def test_training_error_marks_run_as_failed(history, train, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(recorded_runs, "write_run", outage)
        train("new")
    with pytest.raises(ValueError, match="is Failed"):
        train("new")
    weekly_runs = history.runs_of("weekly").select("entity_id", "status", "artefact_id")
    assert_rows_equal(
        weekly_runs, [("old", "Succeeded", "../a b"), ("new", "Failed", None)]
    )


def test_warm_start_requires_a_stored_model(spark, awkward, history, train):
    for workflow in ("hopeless", "forgetful", "weekly"):
        with pytest.raises((LookupError, FileNotFoundError)):
            train("new", continue_workflow=workflow)
    assert history.table(RUNS).count() == len(EARLIER_RUNS)

    recorded_runs.adopt_model(
        spark, history.path, "weekly", awkward.path("model_nodes"), "current"
    )
    for _ in range(2):
        child_model = history.model(
            train("new", continue_workflow="weekly", added_trees=2)
        )
        assert len(child_model.trees) == len(awkward.model().trees) + 2
    assert history.model("../a b") == awkward.model()
    assert_rows_equal(
        history.table(METRICS).select("run_id", "parent_run_id"), [("new", "old")]
    )


def test_release_gate_evaluates_new_run_without_affecting_other_workflows(
    spark, medium
):
    gate_results = queries.train_and_record(spark, medium.folder)
    other_workflows_sql = (
        f"FROM ({RELEASE_GATE_SQL}) WHERE workflow_id != '{queries.WORKFLOW}'"
    )
    unchanged = gate_results.filter("NOT is_new").drop("n_runs", "roc_auc", "is_new")
    assert_matches_sql(unchanged, other_workflows_sql, medium.folder)
    (new_run,) = gate_results.filter("is_new").collect()
    n_previous_runs = (
        medium.table(RUNS).filter(f"workflow_id = '{queries.WORKFLOW}'").count()
    )
    assert (new_run.workflow_id, new_run.n_runs) == (
        queries.WORKFLOW,
        n_previous_runs + 1,
    )
    assert (
        new_run.n_rows == -(-medium.table("subscribers").count() // 5)
        and new_run.roc_auc > 0.85
    )


def test_retraining_warm_starts_from_previous_run_and_reduces_loss(spark, medium):
    first, second = sorted(queries.retrain_from_latest(spark, medium.folder).collect())
    parent = latest_successful(spark, medium.folder).filter(
        f"workflow_id = '{queries.WORKFLOW}'"
    )
    assert [first[3:5]] == collect_rows(parent.select("run_id", "artefact_id"))
    assert second[3:5] == first[1:3] and second.n_runs == first.n_runs + 1
    assert (first.n_trees, second.n_trees) == (120, 140)
    assert (
        first.n_logged
        == second.n_logged
        == -(-medium.table("subscribers").count() // 5)
    )
    assert (
        first.loss_before > first.loss_after == second.loss_before > second.loss_after
    )
