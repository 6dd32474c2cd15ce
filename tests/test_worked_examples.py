"""Test each formula against a small example with hand-calculated expected values."""

import math
from datetime import timedelta

import pytest

from staycast.operators import audit, curves, durations, history, metrics, monitoring
from tests.awkward_data import START
from tests.helpers import assert_rows_equal, table

VALID_PREDICTIONS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (0, 0.6),
    (1, 0.5),
    (0, 0.3),
    (0, 0.1),
    (0, 0.0),
]
INVALID_PREDICTIONS = [(None, 0.9), (2, 0.9), (1, 1.5), (1, math.nan)]

# The first three runs have AUCs of 1, 1/2 and 3/4. The last has no negatives, so AUC is undefined.
LOGGED_PREDICTIONS = {
    "perfect": [(1, 0.9), (0, 0.1)],
    "tied": [(1, 0.4), (0, 0.4)],
    "fair": [(1, 0.9), (0, 0.6), (1, 0.4), (0, 0.1)],
    "failed": [(1, 0.9), (0, 0.1)],
    "one class": [(1, 0.9)],
}


@pytest.fixture(scope="module")
def predictions(spark):
    return table(
        spark, "label int, prob double", VALID_PREDICTIONS + INVALID_PREDICTIONS
    )


@pytest.fixture(scope="module")
def past_runs(spark):
    def make_run(name: str, day: int, lr: float, status: str = "Succeeded") -> tuple:
        return (
            name,
            "weekly",
            status,
            START,
            START + timedelta(day),
            name,
            (lr, 10, 100),
        )

    runs = [
        make_run("perfect", 1, 0.1),
        make_run("tied", 2, 0.1),
        make_run("fair", 5, 0.2),
    ]
    runs += [make_run("failed", 3, 0.1, "Failed"), make_run("one class", 4, 0.2)]
    rows = [
        (name, 1, *row)
        for name, run_rows in LOGGED_PREDICTIONS.items()
        for row in run_rows
    ]
    return table(spark, "training_runs", runs), table(spark, "run_predictions", rows)


def make_calls_df(spark, **durations_by_type):
    rows = [
        (call_type, float(value))
        for call_type, values in durations_by_type.items()
        for value in values
    ]
    return table(spark, "call_type string, duration double", rows)


def test_classification_report(predictions):
    expected = [
        ("0", 3 / 4, 3 / 5, 2 / 3, 5),
        ("1", 1 / 2, 2 / 3, 4 / 7, 3),
        ("accuracy", None, None, 5 / 8, 8),
        ("macro avg", 5 / 8, 19 / 30, 13 / 21, 8),
        ("weighted avg", 21 / 32, 5 / 8, 53 / 84, 8),
    ]
    assert_rows_equal(metrics.classification_report(predictions, []), expected)


def test_lift_by_decile(predictions):
    expected = [(1, 1, 1, 8 / 3, 1 / 3), (2, 2, 1, 4 / 3, 2 / 3), (4, 1, 0, 0, 2 / 3)]
    expected += [(6, 1, 1, 8 / 3, 1), (7, 1, 0, 0, 1), (8, 1, 0, 0, 1), (9, 1, 0, 0, 1)]
    assert_rows_equal(curves.lift_by_decile(predictions, []), expected)


def test_threshold_sweep(predictions):
    sweep_df = metrics.threshold_sweep(predictions, []).filter(
        "percent IN (5, 30, 80, 90)"
    )
    expected = [
        (5, 3, 4, 0, 1, 3 / 7, 1, False),
        (30, 3, 2, 0, 3, 3 / 5, 1, False),
        (80, 1, 0, 2, 5, 1, 1 / 3, False),
        (90, 0, 0, 3, 5, 0, 0, False),
    ]
    assert_rows_equal(
        sweep_df.select("percent tp fp fn tn precision recall passed".split()), expected
    )


def test_score_calibration(spark):
    rows = [
        (0, 0.0),
        (0, 0.09),
        (1, 0.1),
        (0, 0.9),
        (1, 0.95),
        (1, 1.0),
        *INVALID_PREDICTIONS,
    ]
    calibration_df = metrics.calibration(
        table(spark, "label int, prob double", rows), []
    )
    assert_rows_equal(
        calibration_df, [(0, 2, 0.045, 0), (1, 1, 0.1, 1), (9, 3, 0.95, 2 / 3)]
    )


def test_duration_histogram(spark):
    # Day: quartiles 1.75 and 5.25 give a bin width of 3.5, so 5 bins. Night: zero IQR, so 2 bins.
    calls_df = make_calls_df(
        spark,
        Day=[0, 1, 2, 3, 4, 5, 6, 16, math.inf],
        Eve=[2, 2],
        Night=[1, 1, 1, 1, 5],
    )
    day_bins = [
        ("Day", n, 3.2 * n, 3.2 * (n + 1), k, k / 25.6)
        for n, k in enumerate([4, 3, 0, 0, 1])
    ]
    other_bins = [
        ("Eve", 0, 1.5, 2.5, 2, 1),
        ("Night", 0, 1, 3, 4, 0.4),
        ("Night", 1, 3, 5, 1, 0.1),
    ]
    assert_rows_equal(durations.duration_histogram(calls_df), day_bins + other_bins)


def test_duration_density(spark):
    # Durations 0 and 2 have sample standard deviation sqrt(2), so bandwidth is 2 ** (1/2 - 1/5).
    h = 2**0.3
    endpoint_density = (math.exp(-4.5) + math.exp(-((3 + 2 / h) ** 2) / 2)) / (
        2 * h * math.tau**0.5
    )
    density_df = durations.duration_density(
        make_calls_df(spark, Day=[0, 2], Eve=[1, 1])
    )
    expected = [
        ("Day", 0, -3 * h, endpoint_density),
        ("Day", 199, 2 + 3 * h, endpoint_density),
    ]
    assert density_df.count() == 200
    assert_rows_equal(density_df.filter("point IN (0, 199)"), expected)


def test_drift(spark):
    # With add-one smoothing, the bin proportions shift from 2/3 and 1/3 to 1/3 and 2/3.
    baseline = monitoring.Baseline({"x": [1.0]}, {"x": [3, 1]})
    serving_rows = [("moved", x) for x in (1.0, 2.0, 2.0, 5.0)] + [("steady", 0.0)]
    drift_df = monitoring.compute_drift(
        table(spark, "at string, x double", serving_rows), baseline, ["at"]
    )
    assert_rows_equal(
        drift_df, [("moved", "x", 4, 2 / 3 * math.log(2)), ("steady", "x", 1, 0)]
    )


def test_gate_by_state(spark):
    states = [(1, "NY"), (1, "CA"), (2, "CA"), (3, "ca")]
    user_states_df = table(spark, "user_id bigint, state string", states)
    prediction_rows = [
        (1, 1, 0.9),
        (2, 0, 0.5),
        (3, 1, 0.9),
        (None, 0, 0.7),
        (4, 1, 0.2),
        (4, 1, 0.1),
    ]
    predictions_df = table(
        spark, "run_predictions", [("a", *row) for row in prediction_rows]
    )
    expected = [
        ("a", "CA", 2, 1, 1, 1, True),
        ("a", "other", 4, 1 / 4, 1 / 2, 1 / 3, False),
    ]
    assert_rows_equal(
        history.evaluate_gate_by_state(predictions_df, user_states_df), expected
    )


def test_quality_trend(past_runs):
    expected = [
        ("perfect", "weekly", 1, None, None, None),
        ("tied", "weekly", 1 / 2, "perfect", 1, 1),
        ("fair", "weekly", 3 / 4, "tied", 1 / 2, 1),
    ]
    assert_rows_equal(history.quality_trend(*past_runs), expected)


def test_parameter_leaderboard(past_runs):
    expected = [(0.1, 10, 100, 2, 3 / 4, 1, 1), (0.2, 10, 100, 1, 3 / 4, 3 / 4, 0)]
    assert_rows_equal(history.parameter_leaderboard(*past_runs), expected)


def test_subscriber_audit(spark):
    valid_row = (1, "CA", 408, "no", "yes", 0, 2, "no")
    rows = [valid_row, valid_row, valid_row, (1, "ca", 408, "no", "yes", 0, 2, "no")]
    rows += [(2, None, 999, "Yes", "no", -1, 0, "no")] * 2
    rows += [(3, "NY", None, "no", "no", 0, 0, "no")]
    audit_df = audit.audit_subscribers(
        table(spark, "subscribers", rows),
        table(spark, "user_id bigint", [(1,), (3,), (None,)]),
    )
    expected = dict(
        rows=7, extra_copies=3, conflicting_ids=1, bad_state=3, bad_area_code=3
    )
    assert_rows_equal(
        audit_df, (expected | dict(bad_flag=2, bad_counter=2, no_calls=2)).items()
    )
