"""Command-line interface. Each command runs a job function and exposes its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycast.plans import (
    backfill,
    batch_scoring,
    chains,
    experiment,
    incremental,
    preparation,
    recorded_runs,
    release,
    reports,
    selection,
    service,
    training,
    wide_tables,
)
from staycast.queries.catalog import all_queries
from staycast.schema import TABLE_SCHEMAS
from staycast.sources.files import read_parquet, write_parquet
from staycast.streaming import monitors, serving, usage
from staycast.streaming.service import start_service

# Job parameters with these names are DataFrames, loaded from the ``--<name>-path`` option.
TABLE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "features": preparation.read_features,
    "subscribers": partial(read_parquet, columns=TABLE_SCHEMAS["subscribers"]),
    "calls": partial(read_parquet, columns=TABLE_SCHEMAS["calls"]),
    "runs": partial(read_parquet, columns=TABLE_SCHEMAS["training_runs"]),
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of input tables and optionally write the result."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    return write_parquet(result_df, output_path) if output_path else result_df


COMMANDS: dict[str, Callable] = {
    "preprocess": preparation.preprocess_job,
    "features": preparation.features_job,
    "train": training.training_job,
    "score": batch_scoring.scoring_job,
    "train-from-raw": chains.train_from_raw,
    "score-from-raw": chains.score_from_raw,
    "experiment": experiment.run_experiment,
    "warm-start": training.warm_start,
    "tune": selection.tune,
    "cross-validate": selection.cross_validate,
    "open-history": recorded_runs.open_history,
    "adopt-model": recorded_runs.adopt_model,
    "train-and-record": recorded_runs.train_and_record,
    "latest-models": reports.find_latest_models,
    "approve-release": release.approve_release,
    "open-service": service.open_service,
    "release-model": service.release_model,
    "serve": start_service,
    "account-for-calls": reports.account_for_calls,
    "one-hot": wide_tables.one_hot_job,
    "wide-usage": wide_tables.wide_usage_job,
    "backfill-scores": backfill.backfill_job,
    "merge-delivery": incremental.delivery_job,
    "answer-requests": serving.start_scoring,
    "log-predictions": serving.start_prediction_log,
    "watch-distributions": monitors.start_distributions,
    "watch-drift": monitors.start_daily_drift,
    "watch-traffic": monitors.start_hourly_traffic,
    "track-usage": usage.start_usage,
    "track-daily-usage": usage.start_daily_usage,
    "track-scores": usage.start_rescoring,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        "staycast", description="Subscriber retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in TABLE_READERS:
                subparser.add_argument(f"--{parameter.name}-path", required=True)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            elif parameter.name != "spark":
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await its streaming query or show the first rows of its DataFrame."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"staycast {options['command']}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    job = COMMANDS[options["command"]]
    parameters = inspect.signature(job).parameters.values()
    result = job(
        *(_resolve_argument(parameter, spark, options) for parameter in parameters)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, str | int):
        print(result)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    arg_type = (get_args(annotation) or [annotation])[0]
    required = default is inspect.Parameter.empty
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=arg_type.fromisoformat if arg_type in (date, datetime) else arg_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        required=required,
        default=default,
        help=None if required else f"default: {default}",
    )


def _resolve_argument(parameter: inspect.Parameter, spark: SparkSession, options: dict):
    if parameter.name == "spark":
        return spark
    if parameter.name in TABLE_READERS:
        return TABLE_READERS[parameter.name](spark, options[f"{parameter.name}_path"])
    if dataclasses.is_dataclass(parameter.default):
        names = [field.name for field in dataclasses.fields(parameter.default)]
        return dataclasses.replace(
            parameter.default, **{name: options[name] for name in names}
        )
    return options[parameter.name]
