"""Data quality checks on the raw tables, for issues that preprocessing silently keeps or drops."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from staycast.functions.encoding import FINITE_DURATION, is_finite, is_known_category
from staycast.functions.sql import named_columns
from staycast.schema import AREA_CODES, CALL_TYPES, COUNT_FEATURES, FLAG_COLUMNS, STATES
from staycast.sources.scratch import materialize

# Predicates that a valid subscriber row must satisfy, keyed by check name.
_ROW_RULES = {
    "bad_state": is_known_category("state", STATES),
    "bad_area_code": is_known_category("area_code", AREA_CODES),
    "bad_flag": " AND ".join(
        is_known_category(flag, ("yes", "no")) for flag in FLAG_COLUMNS
    ),
    "bad_counter": " AND ".join(f"{counter} >= 0" for counter in COUNT_FEATURES),
}

# Maximum number of hot keys collected to the driver. Any other caller has under 0.1% of the calls.
MAX_HOT_CALLERS = 1_000

# A call's outcome based on its own columns. Overridden if the caller is not a subscriber.
_ROW_LEVEL_OUTCOME = f"""
    CASE WHEN user_id IS NULL THEN 'no_user'
         WHEN NOT {is_known_category("call_type", CALL_TYPES)} THEN 'unlisted_type'
         WHEN {is_finite("duration")} THEN 'used'
         ELSE 'no_duration' END"""


def audit_subscribers(subscribers: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per check, with the number of matching subscriber rows or ids.

    Both tables are reduced to one row per user before the join to avoid skew.
    """
    failures = {name: f"sum(if({rule}, 0, count))" for name, rule in _ROW_RULES.items()}
    user_stats = (
        subscribers.groupBy(*subscribers.columns)
        .count()
        .groupBy("user_id")
        .agg(*named_columns(n_rows="sum(count)", n_variants="count(*)", **failures))
    )
    callers = calls.select("user_id").distinct().withColumn("has_called", lit(True))
    checks = {
        "rows": "n_rows",
        "extra_copies": "n_rows - n_variants",
        "conflicting_ids": "int(n_variants > 1)",
        **{name: name for name in _ROW_RULES},
        "no_calls": "if(has_called, 0, n_rows)",
    }
    return (
        user_stats.join(callers, "user_id", "left")
        .agg(
            *named_columns(
                **{name: f"coalesce(sum({expr}), 0)" for name, expr in checks.items()}
            )
        )
        .unpivot([], list(checks), "check_name", "n_found")
    )


def outcomes_by_caller(calls: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Count calls and sum finite durations in minutes per caller, load date and ``outcome``.

    The outcome is ``used``, or the first reason the call is excluded from the features. Calls are
    aggregated before joining with subscribers, so high-volume callers do not cause skew.
    """
    call_totals = calls.groupBy(
        "user_id", "load_date", *named_columns(own_outcome=_ROW_LEVEL_OUTCOME)
    ).agg(
        *named_columns(n_calls="count(*)", mins=f"coalesce(sum({FINITE_DURATION}), 0D)")
    )
    known_users = (
        subscribers.select("user_id").distinct().withColumn("is_known", lit(True))
    )
    outcome = "if(is_known OR user_id IS NULL, own_outcome, 'unknown_user') AS outcome"
    joined = call_totals.join(known_users, "user_id", "left")
    return joined.selectExpr("user_id", "load_date", outcome, "n_calls", "mins")


def outcome_totals(caller_outcomes: DataFrame) -> DataFrame:
    """Sum the output of ``outcomes_by_caller`` by load date and outcome."""
    totals = named_columns(n_calls="sum(n_calls)", mins="sum(mins)")
    return caller_outcomes.groupBy("load_date", "outcome").agg(*totals)


def get_rejected_calls(calls: DataFrame, caller_outcomes: DataFrame) -> DataFrame:
    """Return the calls that are not ``used``, with their ``outcome``.

    ``caller_outcomes`` is the output of ``outcomes_by_caller``. Calls are joined with the unknown
    callers, who are usually few enough to broadcast. Even in a shuffle join, hot keys cause no
    skew: they are classified from a short list collected to the driver, their used calls are
    filtered out before the join, and their remaining calls get salted join keys.
    """
    callers = (
        caller_outcomes.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *named_columns(
                is_stranger="any(outcome = 'unknown_user')", n_calls="sum(n_calls)"
            )
        )
    )
    hot_callers = (
        callers.orderBy(desc("n_calls"), "user_id").limit(MAX_HOT_CALLERS).collect()
    )

    def user_id_in(rows: list[Row]) -> str:
        return (
            is_known_category("user_id", [row.user_id for row in rows])
            if rows
            else "false"
        )

    is_null_or_hot = f"(user_id IS NULL OR {user_id_in(hot_callers)})"
    is_unknown_hot_caller = user_id_in([row for row in hot_callers if row.is_stranger])
    derived_columns = {
        "outcome": f"if({is_unknown_hot_caller}, 'unknown_user', {_ROW_LEVEL_OUTCOME})",
        "_caller": f"if({is_null_or_hot}, NULL, user_id)",
        "_scatter": f"if({is_null_or_hot}, xxhash64(*), 0)",
    }
    unknown_callers = callers.filter("is_stranger").selectExpr(
        "user_id AS _caller", "0L AS _scatter", "is_stranger AS _is_stranger"
    )
    return (
        calls.select("*", *named_columns(**derived_columns))
        .filter("_caller IS NOT NULL OR outcome != 'used'")
        .join(materialize(unknown_callers), ["_caller", "_scatter"], "left")
        .withColumn("outcome", F.expr("if(_is_stranger, 'unknown_user', outcome)"))
        .filter("outcome != 'used'")
        .select(*calls.columns, "outcome")
    )
