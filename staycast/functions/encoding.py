"""Expressions that encode raw values as model features."""

from collections.abc import Iterable, Sequence

from staycast.functions.sql import literal, literals, quote
from staycast.schema import CALL_TYPES, FEATURES, STATES


def encode_yes_flag(column: str) -> str:
    """Encode an exact ``yes`` as 1 and anything else, including null, as 0."""
    return f"int({quote(column)} <=> 'yes')"


def is_finite(value: str) -> str:
    """Check that ``value`` is not infinite or NaN (above infinity in Spark). Nulls propagate."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def is_known_category(column: str, categories: Iterable[str | int]) -> str:
    """Check whether ``column`` exactly matches one of ``categories``. The result is never null."""
    return f"coalesce({quote(column)} IN ({literals(categories)}), false)"


def feature_vector(features: Sequence[str] = FEATURES) -> str:
    """The given columns as one ``array<double>``."""
    return "array(" + ", ".join(f"double({quote(name)})" for name in features) + ")"


def feature_name(index: str, features: Iterable[str] = FEATURES) -> str:
    """Look up a feature's name by its zero-based ``index`` in the feature vector."""
    return f"array({literals(features)})[{index}]"


# The subscriber has not churned, according to the raw label.
IS_ACTIVE = "NOT (churn <=> 'yes')"

# A call counts toward usage if it has a known type and a finite duration.
IS_VALID_CALL = f"call_type IN ({literals(CALL_TYPES)}) AND {is_finite('duration')}"

# Call duration with non-finite values replaced by null so that aggregates skip them.
FINITE_DURATION = f"if({is_finite('duration')}, duration, NULL)"

# Total valid calls per subscriber, summed from the usage or feature columns.
N_CALLS = " + ".join(f"{call_type.lower()}_calls" for call_type in CALL_TYPES)

# Reports group null and unknown states into a single category.
OTHER_STATE = "other"
REPORTED_STATE = (
    f"if({is_known_category('state', STATES)}, state, {literal(OTHER_STATE)})"
)
