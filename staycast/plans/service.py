"""The model serving schedule and the gated releases that update it.

A service folder has one edition per release decision, recording the gate result and release time.
If the model is approved, the edition also contains the model and its baseline.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from staycast.model import TreeModel
from staycast.operators.metrics import binary_metrics
from staycast.operators.monitoring import SCORE, build_baseline
from staycast.operators.scoring import with_probability
from staycast.plans.baseline import write_baseline
from staycast.schema import RELEASE_THRESHOLDS
from staycast.sources import editions
from staycast.sources.ledger import CommitLog
from staycast.sources.models import load_model, write_model
from staycast.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServingPeriod:
    """The interval in which the model in ``folder`` serves requests. A None bound is open-ended."""

    name: str
    folder: str
    start: datetime | None
    end: datetime | None


def open_service(
    features: DataFrame,
    service_path: str,
    model_path: str,
    model_name: str | None = None,
) -> None:
    """Deploy the initial model with a baseline from ``features``, skipping the release gate."""
    spark = features.sparkSession
    if editions.get_latest_edition(spark, service_path):
        raise FileExistsError(f"{service_path} already has a model in service")
    model = load_model(spark, model_path, model_name)
    decision = {"name": model_name or model_path, "passed": True, "release_time": None}
    _record(
        service_path, decision, model, materialize(with_probability(features, model))
    )


def release_model(
    features: DataFrame,
    service_path: str,
    model_path: str,
    release_time: datetime,
    model_name: str | None = None,
) -> bool:
    """Evaluate a model on labelled ``features`` and, if it passes, serve it from ``release_time``.

    The gate result is recorded and returned either way. A naive datetime is treated as UTC. Past
    responses are not recomputed, so ``release_time`` should not precede requests already served.
    """
    spark = features.sparkSession
    if not editions.get_latest_edition(spark, service_path):
        raise FileNotFoundError(
            f"{service_path} has no model in service to take over from"
        )
    model = load_model(spark, model_path, model_name)
    scored = materialize(with_probability(features, model))
    metrics = binary_metrics(scored.selectExpr("churn AS label", "prob"), []).first()
    decision = {
        "name": model_name or model_path,
        "passed": metrics.passed,
        "release_time": release_time.replace(
            tzinfo=release_time.tzinfo or UTC
        ).isoformat(),
        **{metric: metrics[metric] for metric in RELEASE_THRESHOLDS},
    }
    _record(service_path, decision, model, scored)
    log.info("release decision: %s", decision)
    return metrics.passed


def load_serving_schedule(
    spark: SparkSession, service_path: str
) -> list[ServingPeriod]:
    """Return the serving periods in chronological order.

    Each release supersedes previously recorded ones from its release time onward.
    """
    releases: list[tuple[datetime | None, dict]] = []
    for decision in CommitLog(spark, service_path):
        if decision["passed"]:
            start = decision["release_time"] and datetime.fromisoformat(
                decision["release_time"]
            )
            releases = [
                (ts, release) for ts, release in releases if ts is None or ts < start
            ]
            releases.append((start, decision))
    if not releases:
        raise FileNotFoundError(f"{service_path} has no model in service")
    return [
        ServingPeriod(
            decision["name"], f"{service_path}/{decision['edition']}", start, end
        )
        for (start, decision), (end, _) in pairwise([*releases, (None, {})])
    ]


def _record(
    service_path: str, decision: dict, model: TreeModel, scored: DataFrame
) -> None:
    spark = scored.sparkSession
    with editions.publishing(spark, service_path, "service", **decision) as folder:
        if decision["passed"]:
            write_model(spark, model, f"{folder}/model")
            baseline = build_baseline(scored.withColumnRenamed("prob", SCORE))
            write_baseline(spark, baseline, f"{folder}/baseline")
