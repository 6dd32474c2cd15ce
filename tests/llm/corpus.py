"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staycast.sources.files import create_small_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc key id copy size block kept numbers ticket place _salt a.b c`d".split()
)

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo na ne ni no ré zü".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line) + "." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  words",
    "it's  they'll\t \n\n 12345 ...  ",
    "tabs\tand\r\nreturns\x0b\x0cfeeds\x1c\x00 end\n",
    "no\u00a0 break\u2003 \u3000 \u2028 \u0085 spaces\u00a0\n x",
    "İstanbul ÄÖÜ é è 漢字かな 👩\u200d👩\u200d👧 🜁 e\u0301",
    "before <|endoftext|> after <|end",
    "same line\nsame line\n\nsame line\n \n ",
    "a b c d e a b c d e a b c d e f g #$% <b> | *",
    "x" * 5_000,
    generate_text(1, 40),
    generate_text(1, 40),
    generate_text(2, 30_000, words_per_line=10_000),
]

# Includes null IDs, a duplicate ID with different texts, and exact duplicate rows.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(3, 30)),
    (None, generate_text(3, 30)),
    (None, None),
    (-(2**63), generate_text(4, 30)),
    (2**63 - 1, generate_text(5, 30)),
    (100, generate_text(6, 30)),
    (100, generate_text(7, 30)),
    (101, generate_text(8, 30)),
    (101, generate_text(8, 30)),
]


def make_documents_df(
    spark: SparkSession, rows, sources=("web", "books", None)
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, assigning sources round-robin by ID."""
    document_rows = [
        (
            doc_id,
            text,
            None,
            sources[(doc_id or 0) % len(sources)],
            text and len(text) or 0,
        )
        for doc_id, text in rows
    ]
    return create_small_dataframe(spark, document_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_passed_through(rows, replaced_columns=()) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced_columns
    )


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, {"doc_id": "bigint", "label": "int"})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_no_python(df: DataFrame) -> None:
    assert not any(
        name in get_executed_plan(df)
        for name in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
