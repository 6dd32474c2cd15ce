"""Evaluate past training runs using their logged holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import curves, metrics, sketches
from staycast.queries import definitions as sql
from staycast.queries.dataset import Dataset

PER_RUN = ["run_id"]

_POINTS = f"""{sql.VALID_PREDICTIONS_CTE},
points AS (
    SELECT run_id, row_number() OVER above AS point, prob,
        sum(sum(label)) OVER above AS tp, sum(sum(1 - label)) OVER above AS fp,
        sum(sum(label)) OVER run AS p, sum(sum(1 - label)) OVER run AS n
    FROM usable GROUP BY run_id, prob
    WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY prob DESC))"""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("run_predictions")


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the predicted class to each logged prediction by thresholding its probability."""
    return metrics.with_predicted_class(_read_predictions(spark, data_dir))


THRESHOLD_SCORES_SQL = """
SELECT *, if(prob BETWEEN 0 AND 1, (prob > 0.5)::INT, NULL) AS predicted FROM run_predictions"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), PER_RUN)


CONFUSION_MATRIX_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE}
SELECT run_id, actual, predicted,
    count(*) FILTER (label = actual AND (prob > 0.5)::INT = predicted) AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM usable)
GROUP BY ALL"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, precision, recall, F1 and number of invalid rows skipped."""
    return metrics.binary_metrics(_read_predictions(spark, data_dir), PER_RUN).select(
        "run_id", "n_rows", "n_skipped", "accuracy", "precision", "recall", "f1"
    )


BINARY_METRICS_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE}
SELECT run_id, count(label) AS n_rows, n_logged - n_rows AS n_skipped, {sql.METRIC_COLUMNS}, {sql.F1} AS f1
FROM (SELECT run_id, count(*) AS n_logged FROM run_predictions GROUP BY run_id)
    LEFT JOIN usable USING (run_id)
GROUP BY run_id, n_logged"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.classification_report(_read_predictions(spark, data_dir), PER_RUN)


CLASSIFICATION_REPORT_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE},
classes AS (
    SELECT run_id, class,
        coalesce(avg((label = class)::INT) FILTER (guess = class), 0) AS p,
        coalesce(avg((guess = class)::INT) FILTER (label = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (label = class) AS n
    FROM (SELECT *, (prob > 0.5)::INT AS guess, unnest([0, 1]) AS class FROM usable)
    GROUP BY run_id, class)
SELECT run_id, class::VARCHAR AS line, p AS "precision", r AS recall, f AS f1, n AS support
FROM classes
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, {sql.ACCURACY}, count(*) FROM usable GROUP BY 1
UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n),
    sum(f * n) / sum(n), sum(n)::BIGINT FROM classes GROUP BY 1"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's false and true positive rates at every distinct score."""
    return curves.roc_curve(_read_predictions(spark, data_dir), PER_RUN)


ROC_CURVE_SQL = f"""
WITH {_POINTS}
SELECT run_id, point, prob AS threshold, fp / n AS fpr, tp / p AS tpr FROM points WHERE p * n > 0
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM points WHERE p * n > 0"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve."""
    metrics_df = curves.quality(_read_predictions(spark, data_dir), PER_RUN)
    return metrics_df.select("run_id", "n_positive", "n_negative", "roc_auc")


ROC_AUC_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE}
SELECT run_id, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
    {sql.ROC_AUC} AS roc_auc
FROM {sql.with_midranks("usable", "run_id")} GROUP BY run_id"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall at every distinct score."""
    return curves.pr_curve(_read_predictions(spark, data_dir), PER_RUN)


PR_CURVE_SQL = f"""
WITH {_POINTS}
SELECT run_id, point, prob AS threshold, tp / (tp + fp) AS "precision", tp / p AS recall
FROM points WHERE p > 0
UNION ALL SELECT DISTINCT run_id, 0, NULL, 1, 0 FROM points WHERE p > 0"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's precision-recall curve as average precision."""
    return curves.average_precision(_read_predictions(spark, data_dir), PER_RUN)


AVERAGE_PRECISION_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE}
SELECT run_id, count(*) AS n_rows, sum(label)::BIGINT AS n_positive,
    avg(hit_rate) FILTER (label = 1) AS average_precision
FROM (SELECT *, avg(label) OVER (PARTITION BY run_id ORDER BY prob DESC) AS hit_rate FROM usable)
GROUP BY run_id"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean binary cross-entropy."""
    return metrics.log_loss(_read_predictions(spark, data_dir), PER_RUN)


LOG_LOSS_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE}
SELECT run_id, count(*) AS n_rows, {sql.LOG_LOSS} AS log_loss FROM usable GROUP BY run_id"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics and release gate result at decision thresholds from 5% to 95%."""
    return metrics.threshold_sweep(_read_predictions(spark, data_dir), PER_RUN).drop(
        "accuracy", "f1"
    )


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE},
tried AS (SELECT *, unnest(range(5, 100, 5))::INT AS "percent" FROM usable)
SELECT run_id, "percent",
    count(*) FILTER (label = 1 AND flagged) AS tp, count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label = 1) - tp AS fn, count(*) FILTER (label = 0) - fp AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    recall > 0.7 AND "precision" > 0.9 AND (tp + tn) / count(*) > 0.9 AS passed
FROM (SELECT *, prob > "percent" / 100 AS flagged FROM tried) GROUP BY 1, 2"""


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's lift and cumulative recall by score decile, for campaign targeting."""
    return curves.lift_by_decile(_read_predictions(spark, data_dir), PER_RUN)


LIFT_BY_DECILE_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE},
ranked AS (
    SELECT *, count(*) OVER run AS n, nullif(sum(label) OVER run, 0) AS p,
        rank() OVER (PARTITION BY run_id ORDER BY prob DESC) - 1 AS greater
    FROM usable WINDOW run AS (PARTITION BY run_id)),
tenths AS (
    SELECT run_id, (1 + 10 * greater // n)::INT AS decile, n, p, count(*) AS n_rows,
        sum(label)::BIGINT AS n_positive
    FROM ranked GROUP BY ALL)
SELECT run_id, decile, n_rows, n_positive, (n_positive / n_rows) / (p / n) AS lift,
    sum(n_positive) OVER (PARTITION BY run_id ORDER BY decile) / p AS cumulative_recall
FROM tenths"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean probability with the observed churn rate in ten score bins."""
    return metrics.calibration(_read_predictions(spark, data_dir), PER_RUN)


SCORE_CALIBRATION_SQL = f"""
WITH {sql.VALID_PREDICTIONS_CTE}
SELECT run_id, least(floor(10 * prob), 9)::INT AS bin, count(*) AS n_rows, avg(prob) AS mean_prob,
    avg(label) AS positive_rate
FROM usable GROUP BY ALL"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guaranteed bounds on each run's ROC AUC, at most 0.01 apart, in a single pass."""
    return sketches.roc_auc_bounds(_read_predictions(spark, data_dir), PER_RUN)


def thinned_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's ROC and PR curves to at most 201 exact points for plotting."""
    return curves.downsample_curves(_read_predictions(spark, data_dir), PER_RUN)
