"""Releasing models to a running request stream. The models and requests are synthetic."""

from datetime import timedelta

import pytest

from staycast.model import Leaf, Split, TreeModel
from staycast.plans import service
from staycast.sources import editions
from staycast.sources.files import write_parquet
from staycast.sources.models import build_node_table
from staycast.sources.scratch import materialize
from staycast.streaming.runtime import TriggerConfig
from staycast.streaming.service import read_service_responses, start_service
from tests.awkward_data import START, make_request_body, write_file
from tests.helpers import assert_rows_equal, outage

NOON = START + timedelta(hours=12)

# Each model's log-odds for international plan subscribers, who are the churners in these tests.
LOG_ODDS = {"first": 1.0, "good": 2.0, "weak": -1.0}
PROB = {"first": 0.7310585786300049, "good": 0.8807970779778823}


@pytest.fixture(scope="module")
def features(awkward):
    return materialize(awkward.features([]).selectExpr("*", "Intl_Plan AS churn"))


@pytest.fixture(scope="module")
def nodes(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("nodes")
    for name, log_odds in LOG_ODDS.items():
        stump = TreeModel(
            {0: Split("Intl_Plan", 0.5, Leaf(-3.0, 1), Leaf(log_odds, 1), 2)}
        )
        write_parquet(build_node_table(spark, stump, name), f"{path}/of={name}")
    return str(path)


def test_rejected_or_interrupted_release_leaves_serving_schedule_unchanged(
    spark, features, nodes, tmp_path, monkeypatch
):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        service.release_model(features, path, nodes, NOON, "good")
    service.open_service(features, path, nodes, "first")
    assert not service.release_model(features, path, nodes, NOON, "weak")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(service, "write_baseline", outage)
        service.release_model(features, path, nodes, NOON, "good")
    assert [entry.name for entry in service.load_serving_schedule(spark, path)] == [
        "first"
    ]
    expected = {
        "name": "weak",
        "passed": False,
        "recall": 0,
        "release_time": NOON.isoformat(),
    }
    assert expected.items() <= editions.get_latest_edition(spark, path).items()


def test_running_stream_switches_to_released_model(spark, features, nodes, tmp_path):
    input_dir = tmp_path / "inbox"
    path = f"{tmp_path}/service"
    output_dir = tmp_path / "replies"

    def write_requests(*requests: tuple) -> None:
        rows = [
            (request_id, "web", ts, make_request_body(Intl_Plan=1))
            for request_id, ts in requests
        ]
        write_file(
            input_dir / ".draft", "score_requests", [*rows, (-1, "web", NOON, "{")]
        )
        (input_dir / ".draft").rename(input_dir / f"{requests[0][0]}.parquet")

    service.open_service(features, path, nodes, "first")
    write_requests((1, START))
    stream = start_service(
        spark, str(input_dir), path, str(output_dir), TriggerConfig("100 milliseconds")
    )
    try:
        stream.processAllAvailable()
        assert service.release_model(features, path, nodes, NOON, "good")
        write_requests((2, NOON), (3, NOON - timedelta(microseconds=1)), (1, START))
        stream.processAllAvailable()
    finally:
        stream.stop()
    # Simulate a crash after the second micro-batch is written but before its checkpoint commit.
    for commit in output_dir.glob("_checkpoint/commits/*1*"):
        commit.unlink()
    write_requests((4, NOON + timedelta(days=1)))
    start_service(spark, str(input_dir), path, str(output_dir)).awaitTermination()

    expected_models = [
        (1, "first"),
        (1, "first"),
        (2, "good"),
        (3, "first"),
        (4, "good"),
    ]
    expected = [
        (request_id, name, PROB[name], 1) for request_id, name in expected_models
    ]
    assert_rows_equal(read_service_responses(spark, str(output_dir)), expected)
