"""Count tokens per document field or section using token character offsets.

Tokens merge across section boundaries, so encoding each section separately would count tokens that
a model never sees. Instead, each document is encoded once and its token spans are joined to its
section intervals. An allocation rule assigns each boundary-crossing token to one section, so
section counts always sum to the document total. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    concat,
    length,
    lit,
    split,
    struct,
    transform,
)

from pleamar.llm.batches import expand_ranges, lengths_to_offsets, rebatch_by_text_bytes
from pleamar.llm.frames import schema_with_doc_id, sanitize_text
from pleamar.llm.vocabularies import Vocabulary

# How to assign a token that spans several sections: by its first character, by its last character,
# or by largest overlap, with ties going to the later section.
ALLOCATION_RULES = ("first", "last", "overlap")

_TOKEN_COUNTS_SCHEMA = (
    "section long, name string, start long, end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, sections: Column, rule: str = "overlap"
) -> DataFrame:
    """Return token counts for each section of each input row, without deduplicating the input.

    ``sections`` is an array of (``name``, ``length``) structs describing consecutive sections from
    the start of the text. Null and negative lengths are treated as 0, and sections are clipped to
    the end of the text. Any trailing text becomes an extra section with a null name, as does a
    document without sections. Null or empty text has no tokens.

    Output columns are ``doc_id``, ``section`` (zero-based), ``name``, ``start`` and ``end`` (code
    points, end exclusive), ``n_tokens``, ``n_crossing`` (the boundary-crossing tokens among them,
    assigned by ``rule``) and ``doc_tokens``. Long texts are not truncated, extra columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    sections_type = "array<struct<name string, length int>>"
    input_sections = coalesce(sections.cast(sections_type), array().cast(sections_type))
    remainder = _section_struct(None, sanitize_text())
    sections_df = docs.select(
        "doc_id",
        sanitize_text(),
        array_append(input_sections, remainder).alias("sections"),
    )
    count_batches = partial(_count, vocabulary=vocabulary, rule=rule)
    return sections_df.mapInArrow(
        count_batches, schema_with_doc_id(docs, _TOKEN_COUNTS_SCHEMA)
    )


def split_sentences(text: Column | str) -> Column:
    """Split text into one section per sentence or line, including trailing whitespace."""
    sentences = split(sanitize_text(text), r"(?<=[.!?]\s|\n)(?=\S)")
    return transform(sentences, lambda sentence: _section_struct("sentence", sentence))


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate fields and return the text with one section per field.

    Null fields are treated as empty. Each separator belongs to the preceding section.
    """
    texts = [sanitize_text(field) for field in fields.values()]
    segments = [concat(text, lit(separator)) for text in texts[:-1]] + texts[-1:]
    return concat(*segments), array(*map(_section_struct, fields, segments))


def assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether the token crosses a section boundary.

    Sections are the intervals between consecutive ``bounds``.
    """
    section_idx = np.searchsorted(bounds, starts, side="right") - 1
    is_crossing = ends > bounds[section_idx + 1]
    starts = starts[is_crossing]
    ends = ends[is_crossing]
    last_section_idx = np.searchsorted(bounds, ends - 1, side="right") - 1
    if rule == "last":
        section_idx[is_crossing] = last_section_idx
    elif rule == "overlap":
        token_idx, candidate_sections = expand_ranges(
            section_idx[is_crossing], last_section_idx + 1
        )
        overlaps = np.minimum(ends[token_idx], bounds[candidate_sections + 1])
        overlaps -= np.maximum(starts[token_idx], bounds[candidate_sections])
        sort_order = np.lexsort((candidate_sections, overlaps, token_idx))
        section_idx[is_crossing] = candidate_sections[
            sort_order[np.cumsum(last_section_idx + 1 - section_idx[is_crossing]) - 1]
        ]
    return section_idx, is_crossing


def _section_struct(name: str | None, text: Column) -> Column:
    return struct(lit(name).cast("string").alias("name"), length(text).alias("length"))


def _count(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, rule: str
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.span_encoder()
    for batch in rebatch_by_text_bytes(batches):
        # Use batch-wide offsets so that a single interval join covers every document.
        texts = batch["text"].to_pylist()
        doc_offsets = lengths_to_offsets(list(map(len, texts)))
        token_starts, token_ends = zip(*map(encode, texts))
        doc_tokens = np.array(list(map(len, token_starts)))
        base_offsets = np.repeat(doc_offsets[:-1], doc_tokens)

        n_sections = batch["sections"].value_lengths().to_numpy()
        doc_idx, section_idx = expand_ranges(np.zeros_like(n_sections), n_sections)
        names, lengths = batch["sections"].flatten().flatten()
        section_offsets = lengths_to_offsets(
            lengths.fill_null(0).to_numpy().clip(min=0)
        )
        section_ends = (
            section_offsets[1:]
            - section_offsets[lengths_to_offsets(n_sections)[doc_idx]]
        )
        bounds = np.concatenate(
            [
                [0],
                np.minimum(
                    doc_offsets[doc_idx] + section_ends, doc_offsets[doc_idx + 1]
                ),
            ]
        )

        spans = (
            np.concatenate(token_starts) + base_offsets,
            np.concatenate(token_ends) + base_offsets,
        )
        token_sections, is_crossing = assign_tokens_to_sections(*spans, bounds, rule)
        counts = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "section": section_idx,
                "name": names,
                "start": bounds[:-1] - doc_offsets[doc_idx],
                "end": bounds[1:] - doc_offsets[doc_idx],
                "n_tokens": np.bincount(token_sections, minlength=len(doc_idx)),
                "n_crossing": np.bincount(
                    token_sections[is_crossing], minlength=len(doc_idx)
                ),
                "doc_tokens": doc_tokens[doc_idx],
            }
        )
        is_empty_remainder = (
            (section_idx > 0)
            & (section_idx == n_sections[doc_idx] - 1)
            & (np.diff(bounds) == 0)
        )
        yield counts.filter(~is_empty_remainder)
