"""Reporting jobs that also write out rejected calls and unsuccessful workflows for review."""

import logging

from pyspark.sql import DataFrame

from staycast.operators.audit import (
    get_rejected_calls,
    outcome_totals,
    outcomes_by_caller,
)
from staycast.operators.history import latest_successful_runs, workflows_without_success
from staycast.sources.files import write_parquet
from staycast.sources.scratch import materialize

log = logging.getLogger(__name__)


def account_for_calls(
    calls: DataFrame, subscribers: DataFrame, set_aside_path: str
) -> DataFrame:
    """Aggregate calls by load date and outcome, and quarantine those excluded from the features."""
    caller_outcomes = materialize(outcomes_by_caller(calls, subscribers))
    write_parquet(get_rejected_calls(calls, caller_outcomes), set_aside_path)
    return outcome_totals(caller_outcomes)


def find_latest_models(runs: DataFrame, unsuccessful_path: str) -> DataFrame:
    """Return each workflow's latest successful run, and write out the workflows that have none."""
    count = write_parquet(workflows_without_success(runs), unsuccessful_path).count()
    if count:
        log.warning(
            "%d workflows have no successful run: see %s", count, unsuccessful_path
        )
    return latest_successful_runs(runs)
