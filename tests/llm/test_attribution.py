from collections import Counter

import pytest
from pyspark.sql.functions import array, lit, struct

from staycast.llm import attribution
from staycast.sources.files import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, assert_passed_through, make_documents_df


def brute_force_counts(offsets, sections, rule):
    char_to_section = [
        i
        for i, section in enumerate(sections)
        for _ in range(section.start, section.end)
    ]
    counts, n_crossing = Counter(), 0
    for start, end in offsets:
        spanned = char_to_section[start:end]
        n_crossing += spanned[0] != spanned[-1]
        counts[
            {
                "first": spanned[0],
                "last": spanned[-1],
                "majority": max(spanned, key=spanned.count),
            }[rule]
        ] += 1
    return [counts[i] for i in range(len(sections))], n_crossing


def make_section_layout(*lengths):
    return array(
        *(struct(lit(str(length)), lit(length).cast("int")) for length in lengths)
    )


@pytest.mark.parametrize(
    "rule, sections",
    [
        ("first", attribution.sentences),
        ("last", attribution.paragraphs),
        ("majority", attribution.sentences),
        ("majority", lambda: make_section_layout(1, 0, 2, None, 1, -3, 1, 2, 2, 3)),
        ("last", lambda: lit(None)),
    ],
)
def test_token_counts_match_brute_force(
    odd_docs, vocabulary, plain_encoding, rule, sections
):
    rows = attribution.count_tokens_by_section(
        odd_docs, vocabulary, sections(), rule
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_passed_through(rows)
    for row in rows:
        boundaries = [0, *(section.end for section in row.sections)]
        assert [
            *(section.start for section in row.sections),
            len(row.text or ""),
        ] == boundaries
        offsets = plain_encoding(row.text).offsets
        counts = [section.n_tokens for section in row.sections]
        assert (counts, row.n_crossing) == brute_force_counts(
            offsets, row.sections, rule
        )
        assert sum(counts) == row.n_tokens == len(offsets)


@pytest.mark.parametrize(
    "rule, counts", [("first", [4, 3, 1]), ("majority", [3, 4, 1])]
)
def test_rule_determines_section_of_boundary_crossing_token(
    spark, vocabulary, rule, counts
):
    docs_df = make_documents_df(spark, [(1, "Go home. The end!\nYes")])
    row = attribution.count_tokens_by_section(
        docs_df, vocabulary, attribution.sentences(), rule
    ).first()
    assert [row.text[s.start : s.end] for s in row.sections] == [
        "Go home. ",
        "The end!\n",
        "Yes",
    ]
    assert ([section.n_tokens for section in row.sections], row.n_crossing) == (
        counts,
        1,
    )


def test_fields_are_concatenated_before_encoding(spark, vocabulary):
    schema = {"the.title": "string", "body": "string"}
    records_df = create_small_dataframe(
        spark, [("inform", "ation"), (None, "word"), (None, None)], schema
    )
    rows = attribution.count_tokens_by_field(
        records_df, vocabulary, list(schema), separator=""
    ).collect()
    assert [[s.n_tokens for s in row.sections] for row in rows] == [
        [1, 0],
        [0, 1],
        [0, 0],
    ]
    assert [section.name for section in rows[0].sections] == list(schema)


def test_handles_empty_input_and_rejects_unknown_rule(no_docs, vocabulary):
    assert (
        attribution.count_tokens_by_section(
            no_docs, vocabulary, attribution.sentences()
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="rule"):
        attribution.count_tokens_by_section(
            no_docs, vocabulary, attribution.sentences(), "nearest"
        )
