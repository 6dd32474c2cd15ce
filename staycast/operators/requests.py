"""Parse, validate and score JSON scoring requests. Row-level steps also support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    lit,
    struct,
    when,
    xxhash64,
)

from staycast.functions.encoding import feature_vector, is_finite, is_known_category
from staycast.functions.rates import is_predicted_churn
from staycast.functions.sql import named_columns, quote
from staycast.functions.strict_json import parse_json_fields
from staycast.model import TreeModel
from staycast.operators.features import encode_features
from staycast.operators.scoring import with_probabilities, with_probability
from staycast.schema import AREA_CODES, NUMERIC_FEATURES, STATES

REQUEST_KEYS = ("State", "Area_Code", *NUMERIC_FEATURES)
VALUE_COLUMNS = tuple(key.lower() for key in REQUEST_KEYS)
ERRORS = ("bad_json", "missing_key", "bad_value")

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode(requests: DataFrame) -> DataFrame:
    """Add ``error`` and the typed ``VALUE_COLUMNS`` from the JSON text in ``body``.

    ``error`` is the first that applies: ``bad_json`` unless the body is one standard JSON object,
    ``missing_key`` if it lacks one of ``REQUEST_KEYS``, ``bad_value`` if a numeric feature is not
    a finite JSON number. On error, all values are null. Otherwise ``state`` is null unless it
    was sent as a string, and ``area_code`` unless it was sent as a number. For duplicate keys, the
    last value is used.

    Bodies are parsed in the JVM. Only those that it rejects fall back to the Python parser.
    """
    passthrough_cols = [quote(name) for name in requests.columns]
    state_col = "_sent.State"
    area_code_col = "_sent.Area_Code"
    field_exprs = {
        "has_keys": " AND ".join(f"_sent.{key} IS NOT NULL" for key in REQUEST_KEYS),
        "state": f"if(schema_of_variant({state_col}) = 'STRING', string({state_col}), NULL)",
        "area_code": f"if(schema_of_variant({area_code_col}) IN ('STRING', 'BOOLEAN'), NULL,"
        f" try_cast({area_code_col} AS double))",
        # Strings keep their quotes when serialized back to JSON, so only numbers cast successfully.
        **{
            key.lower(): f"try_cast(to_json(_sent.{key}) AS double)"
            for key in NUMERIC_FEATURES
        },
    }
    jvm_result = when(col("_sent").isNotNull(), struct(*named_columns(**field_exprs)))
    rejected_body = when(col("_first").isNull(), col("body"))
    fallback_result = parse_json_fields(
        rejected_body, REQUEST_KEYS[:1], REQUEST_KEYS[1:]
    )
    parsed_df = (
        _with_parsed_body(requests)
        .select(*passthrough_cols, _optimization_barrier(jvm_result).alias("_first"))
        .select(
            *passthrough_cols,
            _optimization_barrier(coalesce("_first", fallback_result)).alias("_read"),
        )
    )
    all_finite = " AND ".join(is_finite(f"_read.{key}") for key in NUMERIC_FEATURES)
    error_expr = f"""
        CASE WHEN _read IS NULL THEN 'bad_json'
             WHEN NOT _read.has_keys THEN 'missing_key'
             WHEN ({all_finite}) IS NOT TRUE THEN 'bad_value' END"""
    value_exprs = (
        f"if(error IS NULL, _read.{name}, NULL) AS {name}" for name in VALUE_COLUMNS
    )
    validated_df = parsed_df.withColumn(
        "error", _optimization_barrier(expr(error_expr))
    )
    return validated_df.selectExpr(*passthrough_cols, "error", *value_exprs)


def extract_valid_features(
    requests: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the model features and ``passthrough_cols`` for each valid request."""
    return encode_features(decode(requests).filter("error IS NULL"), passthrough_cols)


def score_requests(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``error`` and ``churn_prob``. Exactly one of the two is non-null for each request."""
    features_df = encode_features(decode(requests), [*requests.columns, "error"])
    return with_probability(features_df, model).selectExpr(
        *requests.columns, "error", "if(error IS NULL, prob, NULL) AS churn_prob"
    )


def build_log_entries(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Build a log entry for each valid request with its body, feature vector and model output."""
    features_df = extract_valid_features(
        requests, ["request_id", "received_at", "body"]
    )
    return with_probability(features_df, model, "output").selectExpr(
        "request_id",
        "received_at",
        "body AS request_body",
        f"{feature_vector(model.features)} AS features",
        "output",
    )


def request_quality(requests: DataFrame) -> DataFrame:
    """Count deliveries, distinct requests, validation errors and unknown categories per endpoint."""
    validated_df = decode(requests).selectExpr(
        "endpoint_id",
        "request_id",
        "error",
        f"{is_known_category('state', STATES)} AS known_state",
        f"{is_known_category('area_code', AREA_CODES)} AS known_area",
    )
    return (
        validated_df.groupBy(*validated_df.columns)
        .count()
        .groupBy("endpoint_id")
        .agg(
            *named_columns(
                n_deliveries="sum(count)",
                n_requests="count(*)",
                **{f"n_{error}": f"count_if(error = '{error}')" for error in ERRORS},
                n_valid="count_if(error IS NULL)",
                n_unlisted_state="count_if(error IS NULL AND NOT known_state)",
                n_unlisted_area="count_if(error IS NULL AND NOT known_area)",
            )
        )
    )


def shadow_comparison(
    requests: DataFrame, current: TreeModel, candidate: TreeModel
) -> DataFrame:
    """Compare the candidate and current models' predictions on past requests, per endpoint."""
    features_df = extract_valid_features(requests, ["endpoint_id", "request_id"])
    return (
        with_probabilities(features_df, {"served": current, "shadow": candidate})
        .select("endpoint_id", "request_id", "served", "shadow")
        .distinct()
        .groupBy("endpoint_id")
        .agg(
            *named_columns(
                n_requests="count(*)",
                n_current=f"count_if({is_predicted_churn('served')})",
                n_candidate=f"count_if({is_predicted_churn('shadow')})",
                n_disagree=f"count_if({is_predicted_churn('served')} != {is_predicted_churn('shadow')})",
                mean_gap="avg(abs(served - shadow))",
                max_gap="max(abs(served - shadow))",
            )
        )
    )


def check_serving_parity(preprocessed_df: DataFrame, model: TreeModel) -> DataFrame:
    """Score each subscriber directly and again as a JSON request, and compare the two paths."""
    fields = ", ".join(f"'{key}', {key}" for key in REQUEST_KEYS)
    body = expr(f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))")
    batch_features_df = encode_features(
        preprocessed_df.withColumn("body", body), ["user_id", "body"]
    )
    requests = with_probability(batch_features_df, model, "batch_prob").selectExpr(
        "user_id", "body", "batch_prob", f"{feature_vector()} AS batch_features"
    )
    serving_features_df = encode_features(
        decode(requests), ["user_id", "batch_prob", "batch_features", "error"]
    )
    return with_probability(serving_features_df, model).selectExpr(
        "user_id",
        "batch_prob",
        "if(error IS NULL, prob, NULL) AS served_prob",
        f"batch_features <=> {feature_vector()} AS same_features",
    )


def _with_parsed_body(requests: DataFrame) -> DataFrame:
    """Add ``_sent``: the request fields of ``body`` as variants, or null if it is not a JSON object.

    Variants preserve a value's JSON type and distinguish JSON null from a missing key.
    ``from_json`` is too lenient in two ways. It continues after an error inside a value, which is
    only reported in the corrupt-record field. It also ignores trailing content, so the body is
    wrapped in an array and must parse as the only element between two sentinels. Each sentinel
    holds the body's hash, so the body cannot forge one.
    """
    digest = xxhash64("body").cast("string")
    sentinel = concat(lit('{"State":'), digest, lit("}"))
    wrapped_body = concat(
        lit('{"items":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    fields = ", ".join(f"{key}: variant" for key in REQUEST_KEYS)
    schema = f"items array<struct<{fields}>>, damaged string"
    document = from_json(
        wrapped_body, schema, _STANDARD_JSON | {"columnNameOfCorruptRecord": "damaged"}
    )
    parsed_df = requests.withColumn("_parsed", _optimization_barrier(document))
    leading_digest, trailing_digest = (
        expr(f"to_json(get(_parsed.items, {i}).State)") for i in (0, 2)
    )
    is_valid = (
        (leading_digest == digest)
        & (trailing_digest == digest)
        & col("_parsed.damaged").isNull()
    )
    return parsed_df.withColumn("_sent", when(is_valid, expr("get(_parsed.items, 1)")))


def _optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so the optimizer cannot inline it into later filters."""
    return explode_outer(array(value))
