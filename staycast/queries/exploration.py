"""Profile the raw tables: frequencies, distributions, quality audits and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import audit, durations, explore, sketches
from staycast.operators.categories import build_vocabulary
from staycast.plans.reports import account_for_calls
from staycast.queries import definitions as sql
from staycast.queries.dataset import Dataset
from staycast.schema import AREA_CODES, CALL_TYPES, FEATURES, STATES
from staycast.sources.scratch import create_scratch_folder


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw subscriber rows."""
    return explore.preview(Dataset(spark, data_dir).table("subscribers"))


PREVIEW_SQL = "SELECT * FROM subscribers ORDER BY ALL NULLS FIRST LIMIT 5"


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw churn label and state value, ranked by descending frequency."""
    return explore.value_counts(
        Dataset(spark, data_dir).table("subscribers"), ["churn", "state"]
    )


VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS position
FROM (UNPIVOT subscribers ON churn, state INTO NAME column_name VALUE value)
GROUP BY column_name, value"""


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscriber count, churn count and churn rate per state."""
    return explore.churn_by_segment(Dataset(spark, data_dir).table("subscribers"))


CHURN_BY_SEGMENT_SQL = """
SELECT state, count(*) AS n_total, count(*) FILTER (churn = 'yes') AS n_left,
    n_left / n_total AS churn_rate
FROM subscribers WHERE state IS NOT NULL GROUP BY state"""


def join_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and churned subscribers in states with at least one churned subscriber."""
    return explore.segments_with_churn(Dataset(spark, data_dir).table("subscribers"))


JOIN_SEGMENT_COUNTS_SQL = """
SELECT * FROM (SELECT state, count(*) AS n_total FROM subscribers GROUP BY state)
JOIN (SELECT state, count(*) AS n_left FROM subscribers WHERE churn = 'yes' GROUP BY state)
USING (state)"""


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted vocabularies for area code, state and call type."""
    dataset = Dataset(spark, data_dir)
    subscriber_vocabulary = build_vocabulary(
        dataset.table("subscribers"), ["area_code", "state"]
    )
    return subscriber_vocabulary.union(
        build_vocabulary(dataset.table("calls"), ["call_type"])
    )


DISTINCT_CATEGORIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS value,
        row_number() OVER (ORDER BY {column})::INT AS position
    FROM (SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL)"""
    for table, column in (
        ("subscribers", "area_code"),
        ("subscribers", "state"),
        ("calls", "call_type"),
    )
)


def usage_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minutes and call counts for each observed pair of caller and raw call type."""
    return explore.usage_long(Dataset(spark, data_dir).table("calls"))


USAGE_LONG_SQL = """
SELECT call_type, user_id, coalesce(sum(duration) FILTER (isfinite(duration)), 0) AS mins,
    count(*) FILTER (isfinite(duration)) AS n_calls
FROM calls WHERE call_type IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of duration per known call type, with automatic binning."""
    return durations.duration_histogram(Dataset(spark, data_dir).table("calls"))


DURATION_HISTOGRAM_SQL = f"""
WITH {sql.DURATIONS_CTES},
spreads AS (
    SELECT call_type, count(*) AS n, min(duration) AS shortest, max(duration) AS longest,
        quantile_cont(duration, 0.75) - quantile_cont(duration, 0.25) AS iqr
    FROM durations GROUP BY call_type),
layouts AS (
    SELECT call_type, n, shortest - if(shortest = longest, 0.5, 0) AS low,
        if(shortest = longest, 1, longest - shortest) AS span,
        least(50, CASE WHEN shortest = longest THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
            ELSE ceil(span / (2 * iqr / pow(n, 1 / 3))) END)::INT AS k
    FROM spreads),
placed AS (
    SELECT call_type, least(floor(k * (duration - low) / span), k - 1)::INT AS bin, duration
    FROM durations JOIN layouts USING (call_type))
SELECT call_type, bin, low + bin * (span / k) AS lower_edge,
    low + (bin + 1) * (span / k) AS upper_edge, count(duration) AS n_calls,
    n_calls / (n * (span / k)) AS density
FROM (SELECT *, unnest(range(k))::INT AS bin FROM layouts) LEFT JOIN placed USING (call_type, bin)
GROUP BY call_type, bin, low, span, k, n"""


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of duration per known call type."""
    return durations.duration_density(Dataset(spark, data_dir).table("calls"))


DURATION_DENSITY_SQL = f"""
WITH {sql.DURATIONS_CTES},
kernels AS (
    SELECT call_type, stddev_samp(duration) * pow(count(*), -0.2) AS h,
        min(duration) - 3 * h AS low, max(duration) + 3 * h AS high
    FROM durations GROUP BY call_type HAVING min(duration) < max(duration)),
grid AS (
    SELECT *, low + point * ((high - low) / 199) AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM kernels)),
curve AS (
    SELECT call_type, point, x,
        avg(exp(-pow((x - duration) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS y
    FROM grid JOIN durations USING (call_type) GROUP BY call_type, point, x, h)
SELECT call_type, point, x, if(y < 1e-12, 0, y) AS density FROM curve"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, grouped by churn label."""
    return explore.profile_features(Dataset(spark, data_dir).features())


FEATURE_PROFILE_SQL = f"""
WITH {sql.PREPROCESSED_CTES}
SELECT feature, churn, count(*) AS n_rows, count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean,
    stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM (SELECT churn, unnest({list(FEATURES)}) AS feature, unnest({sql.FEATURE_VECTOR}) x FROM preprocessed)
GROUP BY ALL"""


def subscriber_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing and invalid subscriber values that preprocessing does not reject."""
    dataset = Dataset(spark, data_dir)
    return audit.audit_subscribers(dataset.table("subscribers"), dataset.table("calls"))


SUBSCRIBER_AUDIT_SQL = f"""
WITH variants AS (SELECT DISTINCT * FROM subscribers),
found AS (
    SELECT count(*) AS "rows",
        count(*) - (SELECT count(*) FROM variants) AS extra_copies,
        (SELECT count(*) FROM (SELECT user_id FROM variants GROUP BY user_id HAVING count(*) > 1))
            AS conflicting_ids,
        count(*) FILTER ((state IN {STATES}) IS NOT TRUE) AS bad_state,
        count(*) FILTER ((area_code IN {AREA_CODES}) IS NOT TRUE) AS bad_area_code,
        count(*) FILTER ((intl_plan IN ('yes', 'no') AND vmail_plan IN ('yes', 'no')
            AND churn IN ('yes', 'no')) IS NOT TRUE) AS bad_flag,
        count(*) FILTER ((vmail_message >= 0 AND custserv_calls >= 0) IS NOT TRUE) AS bad_counter,
        count(*) FILTER (NOT EXISTS (FROM calls WHERE calls.user_id = subscribers.user_id))
            AS no_calls
    FROM subscribers)
SELECT * FROM (UNPIVOT found ON COLUMNS(*) INTO NAME check_name VALUE n_found)"""


def call_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ingested calls by outcome: used, or quarantined with a rejection reason."""
    dataset = Dataset(spark, data_dir)
    quarantine_path = create_scratch_folder(spark, "set-aside")
    return account_for_calls(
        dataset.table("calls"), dataset.table("subscribers"), quarantine_path
    )


CALL_ACCOUNTING_SQL = f"""
SELECT load_date,
    CASE WHEN user_id IS NULL THEN 'no_user'
        WHEN user_id NOT IN (SELECT user_id FROM subscribers) THEN 'unknown_user'
        WHEN (call_type IN {CALL_TYPES}) IS NOT TRUE THEN 'unlisted_type'
        WHEN isfinite(duration) THEN 'used' ELSE 'no_duration' END AS outcome,
    count(*) AS n_calls, coalesce(sum(duration) FILTER (isfinite(duration)), 0) AS mins
FROM calls GROUP BY 1, 2"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of duration per known call type."""
    return sketches.duration_quantiles(Dataset(spark, data_dir).table("calls"))


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers per load date and trailing week to detect incomplete feeds."""
    return sketches.distinct_callers(Dataset(spark, data_dir).table("calls"))


def approx_heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts by share of all call records and estimate their call counts."""
    return sketches.heavy_callers(Dataset(spark, data_dir).table("calls"))
