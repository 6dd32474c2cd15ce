"""Detect toxic passages and score document toxicity.

Each word is scored by its log-odds of occurring in toxic versus clean text, smoothed with a
Dirichlet prior. Discriminative words score high, and all others get a default score just below
zero. A linear-time scan finds every maximal-scoring segment, so a short insult is not diluted by a
long document. Each segment is tested against the extreme value distribution for clean texts of the
same length, and logistic calibration converts the segments' total surprisal to a probability.

Fitting reads a bounded sample of labelled documents. Scoring is a single pass with no shuffle.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staycast.llm.documents import (
    sample_labelled_docs,
    pack_rows,
    unpack_rows,
    sanitized_text,
    with_struct_fields,
)
from staycast.llm.segments import ExtremeValueLaw, Segment, maximal_segments
from staycast.sources.scratch import materialize

TOKEN = re.compile(r"\w+")

# Words too rare to score individually are grouped by prefix, trying these lengths in order.
STEM_LENGTHS = (6, 5, 4)

# A discriminative term must be at least this many times as frequent in toxic texts as in clean
# ones, and the difference must be statistically significant.
MIN_ODDS_RATIO = 10.0

_SCORE_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of discriminative lowercase ``words`` and ``stems``; ``other`` is the default."""

    words: dict[str, float]
    stems: dict[str, float]
    other: float

    def log_odds(self, word: str) -> float:
        """Return the word's score, falling back to its longest known stem, then the default."""
        word = word.lower()
        if word in self.words:
            return self.words[word]
        for length in STEM_LENGTHS:
            if word[:length] in self.stems:
                return self.stems[word[:length]]
        return self.other

    def scanner(self) -> Callable[[str], tuple[int, list[Segment]]]:
        """Build a function that returns a text's word count and word-indexed maximal segments."""
        log_odds = lru_cache(2**18)(self.log_odds)

        def scan(text: str) -> tuple[int, list[Segment]]:
            scores = np.fromiter(map(log_odds, TOKEN.findall(text)), float)
            runs, gap_start = [], 0
            for i in np.flatnonzero(scores > 0).tolist():
                runs += [(gap_start, (i - gap_start) * self.other), (i, scores.item(i))]
                gap_start = i + 1
            return len(scores), maximal_segments(runs)

        return scan


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the distribution of segment scores in clean text, and calibration coefficients.

    ``floor`` is the log-odds of a text with no segments and the lower bound for all texts.
    """

    lexicon: Lexicon
    law: ExtremeValueLaw
    floor: float = -math.inf
    intercept: float = 0.0
    slope: float = 0.0

    def probability(self, evidence: float) -> float:
        """Return the probability that a document is toxic, given its segments' total surprisal."""
        logit = (
            self.intercept + self.slope * math.log1p(evidence)
            if evidence
            else self.floor
        )
        return (1 + math.tanh(max(logit, self.floor) / 2)) / 2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    prior_strength: float = 1.0,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on documents whose ``label`` in ``labels`` is 1 (toxic) or 0 (clean).

    At most ``examples_per_class`` documents of each class are used. The prior adds a class-neutral
    pseudocount of ``prior_strength`` to every term. The model holds at most ``max_terms`` words,
    and as many stems of each length. If either class has no words, every score will be 0.
    """
    examples = materialize(sample_labelled_docs(docs, labels, examples_per_class))
    lexicon = _fit_lexicon(examples, prior_strength, max_terms)
    if lexicon is None:
        return ToxicityModel(Lexicon({}, {}, 0.0), ExtremeValueLaw(1.0, 1.0))

    def compute_stats(text: str, n_words: int, segments: list[Segment]) -> tuple:
        return n_words, len(segments), sum(segment.score for segment in segments)

    stats = _scan_segments(
        lexicon, "n_words long, n_segments long, total double", compute_stats
    )
    clean_stats = (
        examples.where("label = 0").select(stats.alias("found")).select("found.*")
    )
    null_dist = ExtremeValueLaw.fit(
        *clean_stats.groupBy().sum().first(), least=math.log(MIN_ODDS_RATIO)
    )

    uncalibrated = with_toxicity(examples, ToxicityModel(lexicon, null_dist))
    points = np.array(
        sorted(uncalibrated.select("evidence", "label", "weight").collect())
    )
    return ToxicityModel(lexicon, null_dist, *_calibrate(*points.T))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, its underlying ``evidence`` and the toxic ``passages``.

    Each passage has ``start`` and ``end`` character offsets, ``log_odds`` and a ``p_value``: the
    probability of a segment scoring this high in a clean text of the same length. Only passages
    with a p-value of at most ``significance`` are included. Texts with no discriminative words,
    including null and empty texts, get no passages and the model's minimum score.

    Rows are scored independently, regardless of id, and empty input produces empty output. Existing
    columns are preserved unless an added column has the same name.
    """

    def score_document(text: str, n_words: int, segments: list[Segment]) -> tuple:
        surprisals = [
            model.law.surprise(segment.score, n_words) for segment in segments
        ]
        spans = [word.span() for word in TOKEN.finditer(text)] if segments else []
        passages = [
            (spans[start][0], spans[end - 1][1], score, math.exp(-surprisal))
            for (start, end, score), surprisal in zip(segments, surprisals, strict=True)
            if math.exp(-surprisal) <= significance
        ]
        return model.probability(sum(surprisals)), sum(surprisals), passages

    toxicity = _scan_segments(model.lexicon, _SCORE_SCHEMA, score_document)
    return with_struct_fields(docs, toxicity, ["score", "evidence", "passages"])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    scored = with_toxicity(pack_rows(docs, text=col("text")), model)
    return unpack_rows(scored.where(col("score") < threshold))


def _scan_segments(
    lexicon: Lexicon,
    schema_ddl: str,
    build_row: Callable[[str, int, list[Segment]], tuple],
) -> Column:
    """Build a struct column by applying ``build_row`` to each text, its word count and segments."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = lexicon.scanner()
        for batch in batches:
            texts = (text.as_py() for text in batch)
            yield pa.array([build_row(text, *scan(text)) for text in texts], arrow_type)

    return scan_batches(sanitized_text())


def _fit_lexicon(examples: DataFrame, prior: float, max_terms: int) -> Lexicon | None:
    """Select discriminative words, then discriminative stems from the remaining words.

    Return None if either class has no words.
    """
    counts = materialize(_count_word_contexts(examples))
    n_words, total_toxic, total_clean = counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return None
    toxic_rate = total_toxic / (total_toxic + total_clean)
    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    log_odds = log(n_toxic / toxic_rate + prior) - log(
        n_clean / (1 - toxic_rate) + prior
    )
    # Correct for multiple testing: a term's log-likelihood ratio must exceed the maximum expected
    # by chance across all words.
    log_likelihood_ratio = sum(
        observed
        * log(greatest(observed, lit(1)) / ((n_toxic + n_clean) * expected_rate))
        for observed, expected_rate in (
            (n_toxic, toxic_rate),
            (n_clean, 1 - toxic_rate),
        )
    )

    remaining, term_scores = counts, []
    for length in (None, *STEM_LENGTHS):
        term = col("word") if length is None else _stem(length)
        selected_terms = materialize(
            remaining.groupBy(term.alias("term"))
            .agg(log_odds.alias("log_odds"), log_likelihood_ratio.alias("strength"))
            .where(
                col("term").isNotNull() & (col("log_odds") >= math.log(MIN_ODDS_RATIO))
            )
            .where(col("strength") >= math.log(n_words))
            .orderBy(desc("strength"), "term")
            .limit(max_terms)
            .select("term", "log_odds")
        )
        term_scores.append(dict(selected_terms.collect()))
        remaining = remaining.join(
            broadcast(selected_terms), term == col("term"), "left_anti"
        )
    default_score = remaining.agg(least(log_odds, lit(0.0))).first()[0]
    return Lexicon(
        term_scores[0],
        {s: score for stems in term_scores[1:] for s, score in stems.items()},
        default_score,
    )


def _stem(length: int) -> Column:
    return when(F.length("word") >= length, substring("word", 1, length))


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``word`` in ``toxic`` and ``clean`` texts.

    A context is the previous and next word. Counting contexts rather than occurrences prevents
    near-duplicates and boilerplate from making all their words appear discriminative.
    """

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        tokenized = (
            [word.lower() for word in TOKEN.findall(text.as_py())] for text in texts
        )
        return pa.concat_arrays(
            [pa.array([words], pa.list_(pa.string())) for words in tokenized]
        )

    def with_context_hashes(words: Column) -> Column:
        def pair_with_context(word: Column, index: Column) -> Column:
            context = xxhash64(get(words, index - 1), lit(" "), get(words, index + 1))
            return struct(word.alias("word"), context.alias("context"))

        return transform(words, pair_with_context)

    return (
        examples.select("label", tokenize("text").alias("words"))
        .select("label", inline(with_context_hashes(col("words"))))
        .distinct()
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )


def _calibrate(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the floor, intercept and slope by logistic regression, using Newton's method.

    An L2 penalty keeps the coefficients finite on separable data.
    """
    inputs = np.column_stack([np.ones(len(evidence)), evidence > 0, np.log1p(evidence)])
    coefficients = np.zeros(3)
    penalty = np.diag([0.01, 0.1, 0.1])
    for _ in range(100):
        probs = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        gradient = inputs.T @ (weights * (labels - probs)) - penalty @ coefficients
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs + penalty
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    floor, shift, slope = coefficients.tolist()
    return [floor, floor + shift, max(slope, 0.0)]
