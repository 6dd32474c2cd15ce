"""Expressions for classification metrics, over columns named ``tp``, ``fp``, ``fn`` and ``tn``."""

from staycast.functions.sql import literal
from staycast.schema import DECISION_THRESHOLD, RELEASE_THRESHOLDS

# Epsilon for clipping likelihoods away from 0 and 1 so that log loss stays finite.
LIKELIHOOD_CLIP = 1e-15


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def is_predicted_churn(
    prob: str = "prob", threshold: float = DECISION_THRESHOLD
) -> str:
    """Check whether the churn probability is strictly greater than the threshold."""
    return f"({prob} > {literal(threshold)})"


def surprise(likelihood: str) -> str:
    """Compute per-row log loss: the negative log of the clipped likelihood."""
    low = literal(LIKELIHOOD_CLIP)
    high = literal(1 - LIKELIHOOD_CLIP)
    return f"-ln(least(greatest({likelihood}, {low}), {high}))"


def classification_rates(
    tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn"
) -> dict[str, str]:
    """Return accuracy, precision, recall and F1. Swap the counts to treat class 0 as positive."""
    return {
        "accuracy": safe_divide(f"{tp} + {tn}", f"{tp} + {fp} + {fn} + {tn}"),
        "precision": safe_divide(tp, f"{tp} + {fp}"),
        "recall": safe_divide(tp, f"{tp} + {fn}"),
        "f1": safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


# Matches logged predictions that can be evaluated. NaN sorts above 1, so it fails the range check.
IS_VALID_PREDICTION = "(label IN (0, 1) AND prob >= 0 AND prob <= 1)"

# True if every release metric exceeds its threshold.
PASSES_RELEASE_GATE = " AND ".join(
    f"{classification_rates()[metric]} > {literal(threshold)}"
    for metric, threshold in RELEASE_THRESHOLDS.items()
)
