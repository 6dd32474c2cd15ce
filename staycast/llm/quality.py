"""Filter documents with interpretable rules on text statistics, using Spark SQL functions.

Two base rules reject texts that are too short or too repetitive. The others are learned from
labelled documents. Rules are applied in one pass without a shuffle, and the output records which
rule rejected a document.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from staycast.llm.decision_list import Rule, first_matching_rule, learn_rules
from staycast.llm.documents import (
    WORD,
    sample_labelled_docs,
    let,
    pack_rows,
    unpack_rows,
    sanitized_text,
    words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Ratio features available to the rules, as (numerator, denominator) columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 10_000
) -> list[Rule]:
    """Learn rejection rules from ``labels``, where a ``label`` of 0 means reject and 1 means keep.

    Training uses the statistics of at most ``examples_per_class`` documents per class, excluding
    those that the base rules already reject.
    """
    sample = _with_statistics(sample_labelled_docs(docs, labels, examples_per_class))
    features = _quality_features()
    train_df = sample.filter(~_fails_base_rules()).select(
        F.hash("doc_id"), "label", "weight", *features.values()
    )
    _, label, weight, *values = (
        np.array(sorted(train_df.collect())).reshape(-1, len(train_df.columns)).T
    )
    return learn_rules(dict(zip(features, values, strict=True)), label == 0, weight)


def with_quality_flags(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add each text's statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters in ``#*$%&|<>``, and ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts the words inside five-word windows that occur more than once.

    ``base_failed`` means fewer than 10 words, as in null and empty texts, or over 20% of them
    repeated. For other texts, ``rejected_by`` describes the first matching rule in ``rules``.

    Rows are processed independently, regardless of id, and empty input gives empty output. Other
    columns are preserved unless an added column has the same name.
    """
    stats_df = _with_statistics(pack_rows(docs, text=col("text"))).drop("text")
    rejected_by = when(
        ~_fails_base_rules(), first_matching_rule(rules, _quality_features())
    )
    return unpack_rows(
        stats_df,
        **{name: col(name) for name in stats_df.columns if name != "doc"},
        base_failed=_fails_base_rules(),
        rejected_by=rejected_by,
        kept=~_fails_base_rules() & rejected_by.isNull(),
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _quality_features() -> dict[str, Column]:
    ratios = {
        name: col(num) / greatest(denom, lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return ratios | {"n_words": col("n_words")}


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add text statistics through a Spark generator so that later filters do not recompute them."""

    def build_stats(text: Column, tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(tokens), _count_repeated_window_words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_stats(text: Column) -> Column:
        nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            words(text),
            lambda tokens: let(
                nonblank_lines, lambda lines: build_stats(text, tokens, lines)
            ),
        )

    return df.select(
        "*", inline_outer(transform(array(sanitized_text()), compute_stats))
    )


def _window_hashes(tokens: Column) -> Column:
    """Return a 64-bit hash for each sliding window of ``WINDOW_WORDS`` words."""
    n_windows = greatest(size(tokens) - WINDOW_WORDS + 1, lit(0))
    return transform(
        F.slice(tokens, 1, n_windows),
        lambda token, i: xxhash64(
            token, *(tokens[i + n] for n in range(1, WINDOW_WORDS))
        ),
    )


def _count_repeated_window_words(hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting by hash makes duplicates adjacent. The sort is skipped for texts without duplicates.
    """

    def count_covered_words(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            neighbours = get(windows, i - 1)["hash"], get(windows, i + 1)["hash"]
            return window["hash"].isin(*neighbours)

        starts = F.filter(windows, is_duplicate)["start"]
        spans = transform(
            starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(spans)))

    indexed = transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("start")))
    all_unique = size(array_distinct(hashes)) == size(hashes)
    return when(all_unique, 0).otherwise(let(sort_array(indexed), count_covered_words))
