"""Learn an ordered list of row rejection rules by sequential covering.

A rule is a conjunction of thresholds. It is grown on two thirds of the examples, one threshold at a
time, until it rejects no good example in that set, and then pruned to the prefix that scores best
on the held-out third. Covered examples are removed, and the next rule is learned from the rest
(Cohen, "Fast effective rule induction", 1995). The list runs as one Spark conditional expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Threshold:
    """The predicate ``feature > value`` if ``above`` is true, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the predicate on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds that rejects matching rows."""

    thresholds: tuple[Threshold, ...]

    def covers(self, features: Features) -> np.ndarray | Column:
        """Return whether each row satisfies all thresholds."""
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Return the first rule that matches each row as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    weights: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the bad examples. The examples must be in random order.

    Stops at the first rule that would cover fewer than ``min_support`` additional bad examples, or
    whose weighted holdout precision does not exceed ``min_precision``. Returns no rules unless
    both classes are present.
    """
    bad_weights = weights * is_bad
    good_weights = weights * ~is_bad
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while True:
        rank_in_class = np.where(
            is_bad, (uncovered & is_bad).cumsum(), (~is_bad).cumsum()
        )
        holdout = uncovered & (rank_in_class % 3 == 0)
        thresholds = _grow_rule(
            features, bad_weights, good_weights, uncovered & ~holdout
        )
        if not thresholds:
            return rules
        rule = _prune_rule(
            thresholds,
            features,
            bad_weights * holdout,
            good_weights * holdout,
            min_precision,
        )
        covered = rule.covers(features) & uncovered
        true_pos = bad_weights[covered & holdout].sum()
        false_pos = good_weights[covered & holdout].sum()
        if (covered & is_bad).sum() < min_support or true_pos <= min_precision * (
            true_pos + false_pos
        ):
            return rules
        rules.append(rule)
        uncovered &= ~covered


def _grow_rule(
    features: Mapping[str, np.ndarray],
    bad_weights: np.ndarray,
    good_weights: np.ndarray,
    covered: np.ndarray,
) -> list[Threshold]:
    """Greedily add the threshold with the highest gain until none has a positive gain."""
    thresholds = []
    while bad_weights[covered].any() and good_weights[covered].any():
        candidates = [
            _best_threshold(
                name,
                above,
                values[covered],
                bad_weights[covered],
                good_weights[covered],
            )
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, _, best = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        thresholds.append(best)
        covered = covered & best.holds(features)
    return thresholds


def _best_threshold(
    name: str,
    above: bool,
    values: np.ndarray,
    bad_weights: np.ndarray,
    good_weights: np.ndarray,
) -> tuple[float, float, Threshold | None]:
    """Return (gain, gap, threshold) for the split with the highest information gain.

    The gain is the true positive weight times the increase in log precision. The gap between the
    values on either side of the split, in standard deviations, breaks ties between features.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None

    def sum_covered_weights(weights: np.ndarray) -> np.ndarray:
        weight_per_value = np.bincount(value_indices, weights)
        return (
            weight_per_value[:0:-1].cumsum()[::-1]
            if above
            else weight_per_value[:-1].cumsum()
        )

    true_pos = sum_covered_weights(bad_weights)
    false_pos = sum_covered_weights(good_weights)
    precision = np.maximum(true_pos / (true_pos + false_pos), 1e-12)
    gains = (
        true_pos * np.log(precision * (1 + good_weights.sum() / bad_weights.sum()))
    ).round(6)
    low, high = unique_values[gains.argmax() :][:2]
    return (
        gains.max(),
        (high - low) / values.std(),
        Threshold(name, above, float(low + high) / 2),
    )


def _prune_rule(
    thresholds: list[Threshold],
    features: Mapping[str, np.ndarray],
    bad_weights: np.ndarray,
    good_weights: np.ndarray,
    min_precision: float,
) -> Rule:
    """Return the shortest rule prefix with the highest weighted gain over ``min_precision``."""
    scores = (1 - min_precision) * bad_weights - min_precision * good_weights
    prefixes = [
        Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)
    ]
    return max(prefixes, key=lambda rule: scores[rule.covers(features)].sum())
