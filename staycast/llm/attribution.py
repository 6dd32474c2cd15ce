"""Token counts per field or section of a document.

Encoding each section separately would miscount, because a token such as " The" includes the space
that ends the previous sentence. Instead, the document is encoded once, the tokens' character spans
are joined to the section intervals, and a configurable rule assigns tokens that span multiple
sections. The join runs within the task that holds the document, so tokens are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from staycast.functions.sql import to_ddl, quote
from staycast.llm import ragged
from staycast.llm.bpe import Encoder
from staycast.llm.documents import let, sanitized_text, with_struct_fields, words
from staycast.llm.vocabulary import Vocabulary

RULES = ("first", "last", "majority")

# Each pattern's matches are contiguous and include their trailing whitespace.
_SENTENCE = r"(?s).+?(?:(?<=[.!?])\s+|(?<=\n)\s*|\z)"
_PARAGRAPH = r"[^\n]+\n*|\n+"

_FIELDS = {
    "n_tokens": "long",
    "n_crossing": "long",
    "sections": "array<struct<name: string, start: int, end: int, n_tokens: int>>",
}


def sentences() -> Column:
    """Split the text into one section per sentence. A line break also ends a sentence."""
    return _split_into_sections("sentence", _SENTENCE)


def paragraphs() -> Column:
    """Split the text into one section per paragraph, including trailing line breaks."""
    return _split_into_sections("paragraph", _PARAGRAPH)


def count_tokens_by_section(
    docs: DataFrame, vocabulary: Vocabulary, sections: Column, rule: str = "majority"
) -> DataFrame:
    """Add ``n_tokens``, and ``sections`` with the name, span and token count of each section.

    The ``sections`` argument is an array of ``name`` and ``n_chars`` structs describing contiguous
    sections from the start of the text. Sections are truncated at the end of the text, a null or
    negative length is treated as 0, and any remaining text forms a final section with a null name.
    The per-section counts therefore sum to ``n_tokens``.

    ``n_crossing`` counts the tokens that cross a section boundary. Depending on ``rule``, such a
    token is assigned to the section containing its ``first`` character, its ``last`` character, or
    the ``majority`` of its characters, with ties going to the earlier section. Null or empty text
    has no tokens.

    Rows are processed independently, regardless of id, and empty input returns no rows. Other
    columns pass through, unless an output column of the same name replaces them.
    """
    return _count_tokens(docs, vocabulary, sanitized_text(), sections, rule)


def count_tokens_by_field(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Concatenate the ``fields`` columns and count per field, like ``count_tokens_by_section``.

    Null fields are treated as empty strings. Each separator belongs to the preceding field.
    """
    values = [coalesce(col(quote(name)).cast("string"), lit("")) for name in fields]
    parts = [*(concat(value, lit(separator)) for value in values[:-1]), values[-1]]
    parts = [make_valid_utf8(part) for part in parts]
    sections = array(*map(_make_section, fields, parts))
    return _count_tokens(records, vocabulary, concat(*parts), sections, rule)


def _make_section(name: str, text: Column) -> Column:
    return struct(lit(name).alias("name"), length(text).alias("n_chars"))


def _split_into_sections(name: str, pattern: str) -> Column:
    return transform(
        words(sanitized_text(), pattern), lambda part: _make_section(name, part)
    )


def _count_tokens(
    df: DataFrame, vocabulary: Vocabulary, text: Column, sections: Column, rule: str
) -> DataFrame:
    if rule not in RULES:
        raise ValueError(f"the rule must be one of {', '.join(RULES)}")

    @arrow_udf(to_ddl(_FIELDS))
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts, layouts in batches:
            for batch_slice in ragged.slices(texts):
                yield _attribute_tokens(
                    encoder, texts[batch_slice], layouts[batch_slice], rule
                )

    def append_remainder(layout: Column) -> Column:
        n_remaining = aggregate(layout["n_chars"], length(text), _remaining_chars)
        remainder = struct(
            lit(None).cast("string").alias("name"), n_remaining.alias("n_chars")
        )
        return concat(
            layout, F.filter(array(remainder), lambda section: section["n_chars"] > 0)
        )

    typed_sections = coalesce(
        sections.cast("array<struct<name: string, n_chars: int>>"), array()
    )
    return with_struct_fields(
        df, count_tokens_udf(text, let(typed_sections, append_remainder)), list(_FIELDS)
    )


def _remaining_chars(n_chars: Column, section: Column) -> Column:
    return greatest(n_chars - greatest(section, lit(0)), lit(0))


def _attribute_tokens(
    encoder: Encoder, texts: pa.Array, layouts: pa.Array, rule: str
) -> pa.Array:
    """Count tokens per section for a batch, using character offsets into the concatenated texts."""
    token_ids, token_offsets = encoder.encode(texts)
    text_offsets = ragged.offsets_from_sizes(pc.utf8_length(texts).to_numpy())
    n_sections = layouts.value_lengths().to_numpy()
    layout_offsets = ragged.offsets_from_sizes(n_sections)
    section_to_text = np.repeat(np.arange(len(texts)), n_sections)

    names, lengths = layouts.flatten().flatten()
    char_offsets = ragged.offsets_from_sizes(lengths.fill_null(0).to_numpy().clip(0))
    base_offsets = char_offsets[layout_offsets[section_to_text]]
    n_chars = np.diff(text_offsets)[section_to_text]
    starts, ends = (
        np.minimum(offsets - base_offsets, n_chars)
        for offsets in (char_offsets[:-1], char_offsets[1:])
    )

    section_ids, crossing_idx = _assign_sections(
        *encoder.spans(token_ids), ragged.offsets_from_sizes(ends - starts), rule
    )
    sections = ragged.struct_array(
        name=names,
        start=starts.astype(np.int32),
        end=ends.astype(np.int32),
        n_tokens=np.bincount(section_ids, minlength=len(names)).astype(np.int32),
    )
    return ragged.struct_array(
        n_tokens=np.diff(token_offsets),
        n_crossing=np.diff(np.searchsorted(crossing_idx, token_offsets)),
        sections=ragged.list_array(sections, layout_offsets),
    )


def _assign_sections(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's assigned section and the indices of spans that cross ``boundaries``."""
    char_to_section = np.repeat(
        np.arange(len(boundaries) - 1, dtype=np.int32), np.diff(boundaries)
    )
    first = char_to_section[starts]
    last = char_to_section[ends - 1]
    crossing_idx = np.flatnonzero(first != last)
    if rule != "majority":
        return (first if rule == "first" else last), crossing_idx

    n_candidates = last[crossing_idx] - first[crossing_idx] + 1
    group_starts = ragged.offsets_from_sizes(n_candidates)[:-1]
    token_idx = np.repeat(crossing_idx, n_candidates)
    section_idx = (
        first[token_idx]
        + np.arange(len(token_idx))
        - np.repeat(group_starts, n_candidates)
    )
    overlap_end = np.minimum(ends[token_idx], boundaries[section_idx + 1])
    overlap = overlap_end - np.maximum(starts[token_idx], boundaries[section_idx])
    first[crossing_idx] = section_idx[np.lexsort((-overlap, token_idx))[group_starts]]
    return first, crossing_idx
