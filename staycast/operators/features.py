"""Build the model's feature table from raw subscriber and call records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycast.functions.encoding import (
    FINITE_DURATION,
    IS_ACTIVE,
    IS_VALID_CALL,
    encode_yes_flag,
)
from staycast.functions.sql import literal, literals, named_columns, quote
from staycast.operators.joins import lookup_join
from staycast.schema import (
    CALL_TYPES,
    CATEGORIES,
    COUNT_FEATURES,
    FEATURES,
    FLAG_COLUMNS,
    USAGE_COLUMNS,
)

NUMERIC_ACCOUNT_COLUMNS = ("area_code", *(name.lower() for name in COUNT_FEATURES))


def active(subscribers: DataFrame) -> DataFrame:
    """Filter raw subscribers to those who have not churned."""
    return subscribers.filter(IS_ACTIVE)


def encode_flags(df: DataFrame, columns: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Encode yes/no strings as 1 for exactly ``yes`` and 0 for everything else."""
    return df.withColumns({column: expr(encode_yes_flag(column)) for column in columns})


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN with 0 in the given numeric columns."""
    return df.fillna(0, list(columns))


def usage_by_type(calls: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per user with the sum and count of finite durations for each known call type.

    Conditional aggregates need one shuffle where ``pivot`` needs two, pre-aggregate high-volume
    users before that shuffle, and work on streaming DataFrames.
    """
    agg_exprs = {}
    for call_type in CALL_TYPES:
        duration = f"if(call_type = {literal(call_type)}, minutes, NULL)"
        agg_exprs[f"{call_type.lower()}_mins"] = f"coalesce(sum({duration}), 0D)"
        agg_exprs[f"{call_type.lower()}_calls"] = f"count({duration})"
    return (
        calls.filter("user_id IS NOT NULL")
        .selectExpr(
            "user_id", *extra_keys, "call_type", f"{FINITE_DURATION} AS minutes"
        )
        .groupBy("user_id", *extra_keys)
        .agg(*named_columns(**agg_exprs))
    )


def aggregate_valid_usage(calls: DataFrame, *extra_keys: str) -> DataFrame:
    """Like ``usage_by_type``, but filter invalid calls at the scan, omitting all-zero users."""
    return usage_by_type(calls.filter(IS_VALID_CALL), *extra_keys)


def join_usage(
    subscribers: DataFrame, usage: DataFrame, how: str = "left"
) -> DataFrame:
    """Join usage to subscribers on ``user_id``. Callers who are not subscribers are dropped."""
    return lookup_join(subscribers, usage, ["user_id"], how)


def clean_subscribers(joined: DataFrame) -> DataFrame:
    """Encode flags and fill missing numeric values with 0 for subscribers joined with usage."""
    return fill_missing(
        encode_flags(joined), [*NUMERIC_ACCOUNT_COLUMNS, *USAGE_COLUMNS]
    )


def preprocess(subscribers: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each subscriber row with 0/1 flags, plus minutes and call counts per call type."""
    return clean_subscribers(join_usage(subscribers, aggregate_valid_usage(calls)))


def one_hot(
    df: DataFrame,
    categories: Mapping[str, Sequence[str | int]] = CATEGORIES,
    separator: str = "=",
) -> DataFrame:
    """Add a 0/1 indicator column per category. Null and unknown values encode as all zeros."""
    # One lookup per column, instead of a string comparison per code, keeps the codegen method small.
    position_exprs, indicators = {}, []
    for column, codes in categories.items():
        alias = f"_position{len(position_exprs)}"
        position_exprs[alias] = (
            f"coalesce(array_position(array({literals(codes)}), {quote(column)}), 0)"
        )
        for position, code in enumerate(codes, 1):
            indicators.append(
                f"int({alias} = {position}) AS {quote(f'{column}{separator}{code}')}"
            )
    return df.select("*", *named_columns(**position_exprs)).selectExpr(
        *map(quote, df.columns), *indicators
    )


def encode_features(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the encoded features in model order, followed by the ``keep`` columns.

    Both preprocessed subscribers and decoded requests use this function, which prevents
    training-serving skew.
    """
    select_exprs = (f"{quote(name)} AS {quote(name)}" for name in (*FEATURES, *keep))
    return one_hot(df).selectExpr(*select_exprs)


def build_feature_table(preprocessed: DataFrame) -> DataFrame:
    """Build the model input table: the features, followed by ``Churn`` and ``User_id``."""
    return encode_features(preprocessed, ["Churn", "User_id"])
