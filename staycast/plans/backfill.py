"""Backfill the score of every active subscriber as of each past load date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    asc_nulls_first,
    col,
    lead,
    lit,
)

from staycast.functions.encoding import N_CALLS
from staycast.functions.sql import to_ddl
from staycast.model import TreeModel
from staycast.operators.features import (
    active,
    join_usage,
    clean_subscribers,
    aggregate_valid_usage,
    encode_features,
)
from staycast.operators.joins import ensure_parallelism
from staycast.operators.scoring import with_probability
from staycast.schema import TABLE_SCHEMAS, USAGE_COLUMNS, USAGE_INPUT_SCHEMA
from staycast.sources import storage
from staycast.sources.editions import (
    get_latest_edition,
    iter_editions_newest_first,
    publishing,
)
from staycast.sources.files import read_parquet, require_no_path_overlap, write_parquet
from staycast.sources.models import load_model

COLUMNS = {
    "as_of_date": "date",
    "user_id": "bigint",
    "n_calls": "bigint",
    "prob": "double",
}


def backfill_job(
    spark: SparkSession,
    subscribers_path: str,
    calls_path: str,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Write scores as of each of ``dates`` (default: all load dates) and return the full history.

    Each run publishes one edition, partitioned by date. It atomically replaces the requested dates,
    including those that no longer have any rows, and leaves other dates unchanged.
    """
    require_no_path_overlap(
        spark, output_path, subscribers_path, calls_path, model_path
    )
    subscribers = read_parquet(spark, subscribers_path, TABLE_SCHEMAS["subscribers"])
    calls = read_parquet(spark, calls_path, USAGE_INPUT_SCHEMA | {"load_date": "date"})
    dates = dates or [
        day for (day,) in calls.select("load_date").dropna().distinct().collect()
    ]
    scores = scores_as_of(
        subscribers, calls, load_model(spark, model_path, model_name), dates
    )
    with publishing(
        spark, output_path, "score-history", days=list(map(str, dates))
    ) as folder:
        write_parquet(
            scores.withColumn("day", col("as_of_date")), folder, partition_by=["day"]
        )
    return read_score_history(spark, output_path)


def read_score_history(
    spark: SparkSession, path: str, dates: Sequence[date] = ()
) -> DataFrame:
    """Read scores for ``dates`` (default: all), each from the latest edition that covers it."""
    if get_latest_edition(spark, path) is None:
        raise FileNotFoundError(f"{path} holds no finished build of a score history")
    requested = set(map(str, dates))
    partition_paths = {}
    for edition in iter_editions_newest_first(spark, path):
        for day in (
            requested.intersection(edition["days"]) if requested else edition["days"]
        ):
            partition_paths.setdefault(day, f"{edition['folder']}/day={day}")
        if requested and requested == partition_paths.keys():
            break
    existing = [
        folder for folder in partition_paths.values() if storage.exists(spark, folder)
    ]
    return spark.read.schema(to_ddl(COLUMNS)).parquet(
        *existing, recursiveFileLookup=True
    )


def scores_as_of(
    subscribers: DataFrame, calls: DataFrame, model: TreeModel, dates: Sequence[date]
) -> DataFrame:
    """Compute point-in-time scores for active subscriber rows from the calls loaded by each date.

    Calls are scanned once, regardless of the number of dates. Each row is scored once per interval
    between its user's load dates, and that score is repeated for every date in the interval.
    """
    as_of_dates = lit(sorted(set(dates))).cast("array<date>")
    active_df = active(subscribers)
    daily_usage = aggregate_valid_usage(
        calls.filter(col("load_date") <= array_max(as_of_dates)), "load_date"
    )
    # Add a row with null load date and usage to start each user's first interval.
    deltas = daily_usage.unionByName(
        active_df.select("user_id").distinct(), allowMissingColumns=True
    )

    user_window = Window.partitionBy("user_id").orderBy(asc_nulls_first("load_date"))
    running_totals = {name: F.sum(name).over(user_window) for name in USAGE_COLUMNS}
    excluded = F.filter(
        as_of_dates, lambda day: (day < col("load_date")) | (day >= col("until"))
    )
    intervals = (
        deltas.withColumns(
            running_totals | {"until": lead("load_date").over(user_window)}
        )
        .select(
            "user_id",
            *USAGE_COLUMNS,
            array_except(as_of_dates, excluded).alias("dates"),
        )
        .filter("size(dates) > 0")
    )
    cleaned = ensure_parallelism(
        clean_subscribers(join_usage(active_df, intervals, "inner")), calls
    )
    scored = with_probability(encode_features(cleaned, ["user_id", "dates"]), model)
    exploded = scored.selectExpr(
        "*", "explode(dates) AS as_of_date", f"{N_CALLS} AS n_calls"
    )
    return exploded.select(*COLUMNS)
