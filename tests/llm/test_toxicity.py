import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from staycast.llm import queries
from staycast.llm.segments import ExtremeValueLaw, maximal_segments
from staycast.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents_df,
    make_labels_df,
    generate_text,
)


def brute_force_segments(scores, offset=0):
    """Find the top-scoring segment with no zero-sum prefix or suffix, then recurse on each side."""
    spans = [
        (start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
        if sum(scores[start:end]) > 0
    ]
    if not spans:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best_segment = (offset + start, offset + end, sum(scores[start:end]))
    left_segments = brute_force_segments(scores[:start], offset)
    return [
        *left_segments,
        best_segment,
        *brute_force_segments(scores[end:], offset + end),
    ]


def generate_toxic_text(seed):
    """Generate text with two synthetic insults: a common word and a rare one with a shared stem."""
    return f"{generate_text(seed, 30)} Grumpus {generate_text(-seed, 10)} snarfl{seed} {generate_text(seed + 999, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    # Duplicates of one toxic document must not cause all of its words to be learned as toxic.
    toxic_texts = [generate_toxic_text(n) for n in range(1, 41)] + [
        generate_toxic_text(1) + " harmless"
    ] * 30
    texts = toxic_texts + [generate_text(n, 70) for n in range(2_000, 2_300)] + [None]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    edge_case_labels = [(None, 1), (100, None), (101, 7), (0, 1), (9_999, 1)]
    return fit_toxicity(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, labels + edge_case_labels),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(enumerate(scores)) == brute_force_segments(scores)


def test_segment_scan_is_linear_for_declining_cumulative_scores():
    assert len(maximal_segments(enumerate([1, -2] * 100_000))) == 100_000


def test_fitted_distribution_gives_calibrated_p_values():
    rng = random.Random(5)

    def sample_segment_scores():
        scores = (
            rng.expovariate(0.5) if rng.random() < 0.01 else -1 for _ in range(300)
        )
        return [segment.score for segment in maximal_segments(enumerate(scores))]

    doc_scores = [sample_segment_scores() for _ in range(2_000)]
    distribution = ExtremeValueLaw.fit(
        300 * len(doc_scores), sum(map(len, doc_scores)), sum(map(sum, doc_scores))
    )
    n_flagged = sum(
        distribution.surprise(max(scores), 300) > -math.log(0.05)
        for scores in doc_scores
        if scores
    )
    assert 0.03 < n_flagged / len(doc_scores) < 0.07


def test_learns_toxic_words_and_stems(model):
    assert (set(model.lexicon.words), set(model.lexicon.stems)) == (
        {"grumpus"},
        {"snarfl"},
    )
    assert model.lexicon.other < 0


def test_finds_all_toxic_passages_in_long_document(spark, model):
    filler = generate_text(77, 10_000)
    text = f"İ😀 {filler} GRUMPUS, you snarflette! {filler} grumpus grumpus"
    docs_df = make_documents_df(spark, [(1, text), (2, f"{filler} harmless")])
    toxic, clean = with_toxicity(docs_df, model).orderBy("doc_id").collect()
    passage_texts = [text[passage.start : passage.end] for passage in toxic.passages]
    assert passage_texts == ["GRUMPUS, you snarflette", "grumpus grumpus"]
    assert toxic.score > 0.9 and clean.score < 0.05 and clean.passages == []
    assert [row.doc_id for row in drop_toxic(docs_df, model, 0.3).collect()] == [2]


def test_edge_case_rows_are_not_flagged(odd_docs, no_docs, model):
    docs_df = odd_docs.withColumn("score", lit("old"))
    rows = with_toxicity(docs_df, model).collect()
    assert [row.score for row in rows] == [model.probability(0)] * len(EDGE_CASE_ROWS)
    assert_passed_through(rows)
    assert drop_toxic(docs_df, model, 0.3).collect() == docs_df.collect()
    assert with_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize("known", [[], [(14, 1)], [(14, 0), (0, 1)]])
def test_scores_are_zero_without_training_text_for_both_classes(spark, odd_docs, known):
    degenerate_model = fit_toxicity(odd_docs, make_labels_df(spark, known))
    assert {
        row.score for row in with_toxicity(odd_docs, degenerate_model).collect()
    } == {0.0}


def test_holdout_recall_and_false_positive_rate(spark, medium):
    labels_df = spark.read.parquet(medium.path("labels"))
    holdout_df = (
        queries.toxicity_scores(spark, medium.folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(holdout_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
