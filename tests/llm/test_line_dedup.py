import random
from collections import Counter

import pytest

from staycast.llm import line_dedup
from staycast.llm.documents import WORD
from staycast.llm.line_dedup import CHARACTER, deduplicate_lines, remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    make_documents_df,
    generate_text,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_deduplicate(texts, split, min_units):
    def is_duplicate(a, b):
        return a == b or min(len(a), len(b)) >= min_units and edit_distance(a, b) == 1

    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            units = split(line)
            if not units or not any(
                is_duplicate(units, seen_units) for seen_units in seen
            ):
                retained_lines.append(line)
            seen.append(units)
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize(
    "unit, split, joiner, min_units",
    [(WORD, str.split, " ", 4), (CHARACTER, list, "", 2)],
)
def test_near_duplicate_removal_matches_brute_force(
    spark, monkeypatch, unit, split, joiner, min_units
):
    monkeypatch.setattr(line_dedup, "_SHARES_PER_VARIANT", 3)
    rng = random.Random(min_units)
    lines = [joiner.join(rng.choices("aab😀", k=rng.randint(0, 9))) for _ in range(500)]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    docs_df = make_documents_df(spark, enumerate(texts)).repartition(3)
    rows = remove_repeated_lines(docs_df, unit, min_units).orderBy("doc_id").collect()
    assert [row.text for row in rows] == brute_force_deduplicate(
        texts, split, min_units
    )
    assert sum(row.n_lines_kept + row.n_lines_removed for row in rows) == sum(
        map(bool, lines)
    )
    assert all(row.n_chars == len(row.text) for row in rows)


def test_detects_single_edit_anywhere_in_long_line(spark):
    words = generate_text(1, 20_000, words_per_line=20_000).split()
    variants = [
        words[1:],
        [*words, "new"],
        [*words[:9_999], "new", *words[10_000:]],
        words[2:-2],
    ]
    docs_df = make_documents_df(
        spark, enumerate(" ".join(line) for line in [words, *variants])
    )
    assert sorted(row.doc_id for row in deduplicate_lines(docs_df).collect()) == [0, 4]


def test_keeps_only_first_occurrence_of_boilerplate_line(spark):
    texts = [
        f"this page was made for visitor {i} of our site\n{generate_text(i, 9)}"
        for i in range(3_000)
    ]
    rows = (
        remove_repeated_lines(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        *(text.split("\n")[1] for text in texts[1:]),
    ]


def test_handles_edge_case_rows(odd_docs):
    rows = remove_repeated_lines(odd_docs).collect()
    assert_passed_through(rows)
    input_counts = Counter(EDGE_CASE_ROWS)
    output_counts = Counter((row.doc_id, row.text) for row in rows)
    emptied_rows = [(15, ""), (101, ""), (None, "")]
    assert output_counts - input_counts == Counter(
        [(11, "same line\n\n \n "), *emptied_rows]
    )
    assert output_counts.total() == input_counts.total()

    deduplicated_df = deduplicate_lines(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == output_counts - Counter(emptied_rows)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
