"""Shared DuckDB fragments for the ``*_SQL`` reference statements that define query results.

They favor obvious correctness over performance: they sort whole tables and traverse each tree row
by row. The ``*_CTE`` and ``*_CTES`` constants hold comma-separated common table expressions.
"""

from staycast.schema import (
    QUANTITY_FEATURES,
    AREA_CODES,
    CALL_TYPES,
    FEATURES,
    NUMERIC_FEATURES,
    STATES,
)

_USAGE_AGGREGATES = ", ".join(
    f"coalesce(sum(duration) FILTER (call_type = '{call_type}' AND isfinite(duration)), 0)"
    f" AS {call_type.lower()}_mins,"
    f" count(*) FILTER (call_type = '{call_type}' AND isfinite(duration)) AS {call_type.lower()}_calls"
    for call_type in CALL_TYPES
)
USAGE_CTE = f"usage AS (SELECT user_id, {_USAGE_AGGREGATES} FROM calls WHERE user_id IS NOT NULL GROUP BY user_id)"

PREPROCESSED_CTES = f"""{USAGE_CTE},
preprocessed AS (
    SELECT user_id, state, coalesce(area_code, 0) AS area_code,
        (intl_plan IS NOT DISTINCT FROM 'yes')::INT AS intl_plan,
        (vmail_plan IS NOT DISTINCT FROM 'yes')::INT AS vmail_plan,
        coalesce(vmail_message, 0) AS vmail_message,
        coalesce(custserv_calls, 0) AS custserv_calls,
        (churn IS NOT DISTINCT FROM 'yes')::INT AS churn,
        {", ".join(f"coalesce({name}, 0) AS {name.lower()}" for name in QUANTITY_FEATURES[2:])}
    FROM subscribers LEFT JOIN usage USING (user_id))"""

_INDICATORS = {
    f"Area_Code={code}": f"area_code IS NOT DISTINCT FROM {code}" for code in AREA_CODES
}
_INDICATORS |= {
    f"State={code}": f"state IS NOT DISTINCT FROM '{code}'" for code in STATES
}
INDICATOR_COLUMNS = ", ".join(
    f'({condition})::INT AS "{name}"' for name, condition in _INDICATORS.items()
)
FEATURE_VECTOR = f"[{', '.join(f'({x})::DOUBLE' for x in [*NUMERIC_FEATURES, *_INDICATORS.values()])}]"

_REQUEST_KEYS = ("State", "Area_Code", *NUMERIC_FEATURES)
_NUMERIC_REQUEST_KEYS = _REQUEST_KEYS[1:]
DECODED_REQUESTS_CTES = f"""
deliveries AS MATERIALIZED (
    SELECT row_number() OVER () AS delivery, *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{{')
            AND NOT regexp_matches(
                regexp_replace(body, '"([^"\\\\]|\\\\.)*"', '0', 'g'), '(?i)nan|inf|,\\s*[}}\\]]')
        THEN body END AS object
    FROM score_requests),
members AS (
    SELECT delivery, key, arg_max(type, id) AS type, arg_max(value, id) AS value
    FROM deliveries, json_each(object) WHERE key IN {_REQUEST_KEYS} GROUP BY delivery, key),
numbers AS (
    SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS number
    FROM members),
sent AS (
    SELECT delivery, count(*) AS n_keys,
        count(*) FILTER (key IN {NUMERIC_FEATURES} AND isfinite(number)) AS n_numbers,
        max(value ->> '$') FILTER (key = 'State' AND type = 'VARCHAR') AS state,
        {", ".join(f"max(number) FILTER (key = '{key}') AS {key}" for key in _NUMERIC_REQUEST_KEYS)}
    FROM numbers GROUP BY delivery),
judged AS (
    SELECT *, CASE WHEN object IS NULL THEN 'bad_json'
        WHEN coalesce(n_keys, 0) < {len(_REQUEST_KEYS)} THEN 'missing_key'
        WHEN n_numbers < {len(NUMERIC_FEATURES)} THEN 'bad_value' END AS error
    FROM deliveries LEFT JOIN sent USING (delivery)),
decoded AS (
    SELECT request_id, endpoint_id, received_at, body, error,
        {", ".join(f"if(error IS NULL, {key}, NULL) AS {key.lower()}" for key in _REQUEST_KEYS)}
    FROM judged),
served AS (SELECT * FROM decoded WHERE error IS NULL)"""


def _build_scoring_ctes(table: str) -> str:
    """Build ``<table>_scores`` (all models), ``<table>_current`` and long-format ``<table>_values``."""
    return f"""
{table}_vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, {FEATURE_VECTOR} AS features FROM {table}),
{table}_cells AS MATERIALIZED (
    SELECT row_id, unnest({list(FEATURES)}) AS feature, unnest(features) AS value
    FROM {table}_vectors),
{table}_visits AS (
    SELECT row_id, unnest((SELECT list(node_id) FROM model_nodes WHERE node_depth = 0)) AS node_id
    FROM {table}_vectors
    UNION ALL
    SELECT row_id, if(value <= threshold, left_id, right_id)
    FROM {table}_visits JOIN model_nodes USING (node_id) JOIN {table}_cells USING (row_id, feature)),
{table}_leaves AS (
    SELECT row_id, model_name, tree_index, leaf_value
    FROM {table}_visits JOIN model_nodes USING (node_id) WHERE is_leaf),
{table}_scores AS (
    SELECT *, 1 / (1 + exp(-margin)) AS prob
    FROM {table}_vectors JOIN (
        SELECT row_id, model_name, list_sum(list(leaf_value ORDER BY tree_index)) AS margin
        FROM {table}_leaves GROUP BY row_id, model_name) USING (row_id)),
{table}_current AS (SELECT * FROM {table}_scores WHERE model_name = 'current'),
{table}_values AS (
    SELECT * FROM {table}_cells UNION ALL SELECT row_id, 'score', prob FROM {table}_current)"""


SCORED_SUBSCRIBERS_CTES = f"{PREPROCESSED_CTES}, {_build_scoring_ctes('preprocessed')}"
SCORED_REQUESTS_CTES = f"{DECODED_REQUESTS_CTES}, {_build_scoring_ctes('served')}"

BASELINE_CTES = f"""{SCORED_SUBSCRIBERS_CTES},
sorted AS (SELECT feature, list(value ORDER BY value) AS xs FROM preprocessed_values GROUP BY 1),
edges AS MATERIALIZED (
    SELECT feature, CASE WHEN feature NOT IN {(*QUANTITY_FEATURES, "score")} THEN [0] WHEN xs IS NULL THEN []
        ELSE list_sort(list_distinct([xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]))
        END AS edges
    FROM (SELECT unnest({[*FEATURES, "score"]}) AS feature) LEFT JOIN sorted USING (feature)),
bins AS (SELECT *, unnest(range(len(edges) + 1))::INT AS bin FROM edges),
preprocessed_bins AS (
    SELECT row_id, feature, len([e FOR e IN edges IF e < value])::INT AS bin
    FROM preprocessed_values JOIN edges USING (feature)),
baseline AS (
    SELECT feature, bin, edges[bin + 1] AS upper_edge, count(row_id) AS n_rows
    FROM bins LEFT JOIN preprocessed_bins USING (feature, bin) GROUP BY ALL)"""

BINNED_REQUESTS_CTES = f"""{BASELINE_CTES}, {SCORED_REQUESTS_CTES},
served_bins AS (
    SELECT row_id, endpoint_id, (received_at AT TIME ZONE 'UTC')::DATE AS request_date, feature,
        len([e FOR e IN edges IF e < value])::INT AS bin
    FROM served_values JOIN edges USING (feature) JOIN served_vectors USING (row_id))"""


def build_drift_ctes(key: str) -> str:
    """Build ``drift``: the population stability index of valid requests per ``key`` and feature."""
    return f"""{BINNED_REQUESTS_CTES},
paired AS (
    SELECT {key}, feature, bin, n_rows, count(row_id) AS n_seen
    FROM (SELECT DISTINCT {key}, feature FROM served_bins) JOIN baseline USING (feature)
        LEFT JOIN served_bins USING ({key}, feature, bin)
    GROUP BY ALL),
shares AS (
    SELECT *, (n_seen + 1) / sum(n_seen + 1) OVER w AS r, (n_rows + 1) / sum(n_rows + 1) OVER w AS b
    FROM paired WINDOW w AS (PARTITION BY {key}, feature)),
drift AS (
    SELECT {key}, feature, sum(n_seen)::BIGINT AS n_requests, sum((r - b) * ln(r / b)) AS psi
    FROM shares GROUP BY ALL)"""


DURATIONS_CTES = f"""durations AS (
    SELECT call_type, duration FROM calls WHERE call_type IN {CALL_TYPES} AND isfinite(duration))"""

VALID_PREDICTIONS_CTE = "usable AS (SELECT * FROM run_predictions WHERE label IN (0, 1) AND prob BETWEEN 0 AND 1)"

# Aggregates over ``label`` and ``prob``.
ACCURACY = "coalesce(avg(((prob > 0.5) = (label = 1))::INT), 0)"
PRECISION = "coalesce(avg(label) FILTER (prob > 0.5), 0)"
RECALL = "coalesce(avg((prob > 0.5)::INT) FILTER (label = 1), 0)"
F1 = f"coalesce(2 * {PRECISION} * {RECALL} / nullif({PRECISION} + {RECALL}, 0), 0)"
METRIC_COLUMNS = (
    f'{ACCURACY} AS accuracy, {PRECISION} AS "precision", {RECALL} AS recall'
)
PASSES_RELEASE_GATE = f"({RECALL} > 0.7 AND {ACCURACY} > 0.9 AND {PRECISION} > 0.9)"
LOG_LOSS = "avg(-ln(least(greatest(if(label = 1, prob, 1 - prob), 1e-15), 1 - 1e-15)))"

# ROC AUC via the Mann-Whitney statistic, computed over the output of ``with_midranks``.
ROC_AUC = """(sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""


def with_midranks(predictions: str, keys: str) -> str:
    """Build a subquery that ranks rows by score within each group, averaging tied ranks."""
    return f"""(SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY prob)
        + (count(*) OVER (PARTITION BY {keys}, prob) - 1) / 2 AS midrank FROM {predictions})"""
