"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self


class Segment(NamedTuple):
    """A range of items from ``start`` to ``end`` (exclusive), with their total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(position_scores: Iterable[tuple[int, float]]) -> list[Segment]:
    """Return the best segment and, recursively, the best on either side, ordered by position.

    ``position_scores`` must be in ascending position order; a run of negative scores may be merged
    into one entry. Uses the linear-time scan of Ruzzo and Tompa (1999). Each candidate points to
    the nearest earlier one with a lower starting total, so no search passes a candidate twice.
    """
    stack: list[_Candidate] = []
    total = 0.0
    for position, score in position_scores:
        start = position
        total_before = total
        total = total + score
        lower_idx = len(stack) - 1
        while score > 0:
            while lower_idx >= 0 and stack[lower_idx].total_before >= total_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].total_after >= total:
                stack.append(
                    _Candidate(start, position + 1, total_before, total, lower_idx)
                )
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            start = merged.start
            total_before = merged.total_before
            lower_idx = merged.lower
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in stack]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """The null distribution of segment scores.

    A random sequence of n items is expected to have ``rate * n * exp(-decay * (s - least))``
    segments scoring at least s, where ``least`` is the minimum possible segment score. The maximum
    score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float
    least: float = 0.0

    @classmethod
    def fit(
        cls, n_items: int, n_segments: int, total_score: float, least: float = 0.0
    ) -> Self:
        """Fit the distribution to segments from background data by maximum likelihood.

        One pseudo-observation is added so that the fit is defined for data without segments. It
        scores 1 above ``least``, because the theoretical decay is 1 when scores are log-odds.
        """
        excess = total_score - n_segments * least
        return cls(
            (n_segments + 1) / (n_items + 1), (n_segments + 1) / (excess + 1), least
        )

    def surprise(self, score: float, n_items: int) -> float:
        """Return the negative log p-value of ``score`` as the best segment score in ``n_items``."""
        log_expected = math.log(self.rate * n_items) - self.decay * (score - self.least)
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))
