"""Count tokens per document section, tokenizing the whole text once.

Tokenizing each section separately would miscount at section boundaries. Instead, the character
spans of the document's tokens are joined to the spans of its sections, and a rule allocates each
token that crosses a boundary, so the parts always sum to the document total. No shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    least,
    length,
    lit,
    nullif,
    regexp_instr,
    struct,
    substring_index,
)

from spokewise.llm.arrays import (
    chunk_bounds,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    to_lists,
)
from spokewise.llm.documents import doc_id, valid_text
from spokewise.llm.encoding import TokenSpans, broadcast_encoder

RULES = ("largest", "first", "last", "split")

_SECTIONS = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = """n_tokens long, n_crossing long, n_outside long,
    sections array<struct<name: string, start: long, end: long, tokens: double>>"""


def section(name: str, start: Column, end: Column) -> Column:
    """Build a named character span with a zero-based start and an exclusive end."""
    bounds = start.cast("long").alias("start"), end.cast("long").alias("end")
    return struct(lit(name).alias("name"), *bounds)


def article_sections(text: Column) -> Column:
    """Split a text into its ``lead`` sentence, ``opening`` (rest of the first line) and ``body``."""
    line_end = least(length(substring_index(text, "\n", 1)) + 1, length(text))
    sentence_end = nullif(regexp_instr(text, lit(r"[.!?]\s")), lit(0))
    lead_end = least(sentence_end + 1, line_end)
    return array(
        section("lead", lit(0), lead_end),
        section("opening", lead_end, line_end),
        section("body", line_end, length(text)),
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count each row's tokens and allocate them to ``sections``, an array of :func:`section`.

    A token that overlaps several sections is allocated by ``rule``: to the section with the
    ``largest`` character overlap (the earliest on ties), to the ``first``, to the ``last``, or
    ``split`` proportionally. Returns ``doc_id``, ``n_tokens``, ``n_crossing`` (tokens in several
    sections), ``n_outside`` (tokens in no section), and the ``sections`` in input order, each with
    its ``tokens`` count.

    Sections are clipped to the text, and any overlap is assigned to the section that starts first.
    A null bound defaults to the start or end of the text, a null array means no sections, and null
    text is treated as empty. Texts are never truncated. Null and duplicate ids pass through, other
    columns are ignored, and empty input produces empty output.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @arrow_udf(_COUNTS_SCHEMA)
    def attribute_tokens(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = (
            (texts[start:end], spans[start:end]) for start, end in chunk_bounds(texts)
        )
        return pa.concat_arrays(
            [_count_section_tokens(encoder().spans(t), t, s, rule) for t, s in chunks]
        )

    counts = attribute_tokens(valid_text(), sections.cast(_SECTIONS))
    return docs.select(doc_id(), counts.alias("counts")).select("doc_id", "counts.*")


def _count_section_tokens(
    tokens: TokenSpans, texts: pa.Array, sections: pa.Array, rule: str
) -> pa.Array:
    # Use offsets into the concatenated texts so that one merge of sorted spans covers them all.
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    doc_offsets = counts_to_offsets(lengths)[:-1]
    sections_per_doc = pc.list_value_length(sections).fill_null(0).to_numpy()
    doc_indices = counts_to_row_indices(sections_per_doc)
    names, starts, ends = sections.flatten().flatten()
    starts = starts.fill_null(0).to_numpy().clip(0, lengths[doc_indices])
    ends = (
        ends.fill_null(np.iinfo(np.int64).max)
        .to_numpy()
        .clip(starts, lengths[doc_indices])
    )
    order, starts, ends = _make_disjoint(
        starts + doc_offsets[doc_indices], ends + doc_offsets[doc_indices]
    )

    shift = np.repeat(doc_offsets, np.diff(tokens.offsets))
    shifted_tokens = tokens._replace(
        starts=tokens.starts + shift, ends=tokens.ends + shift
    )
    non_empty = np.flatnonzero(starts < ends)
    counts = np.zeros(len(starts))
    counts[non_empty], n_overlaps = _allocate_tokens(
        shifted_tokens, starts[non_empty], ends[non_empty], rule
    )

    input_order = np.argsort(order)
    bounds = {
        "start": starts[input_order] - doc_offsets[doc_indices],
        "end": ends[input_order] - doc_offsets[doc_indices],
    }
    section_counts = pa.record_batch(
        {"name": names, **bounds, "tokens": counts[input_order]}
    ).to_struct_array()
    fields = {
        "n_tokens": np.diff(tokens.offsets),
        "n_crossing": row_sums(n_overlaps > 1, tokens.offsets),
        "n_outside": row_sums(n_overlaps == 0, tokens.offsets),
        "sections": to_lists(section_counts, counts_to_offsets(sections_per_doc)),
    }
    return pa.record_batch(fields).to_struct_array()


def _make_disjoint(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order and the sorted spans, each trimmed of overlap with earlier spans."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return order, starts, ends


def _allocate_tokens(
    tokens: TokenSpans, starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count tokens per section and sections per token. Sections must be sorted and disjoint."""
    first_section = np.searchsorted(ends, tokens.starts, "right")
    n_overlaps = np.searchsorted(starts, tokens.ends, "left") - first_section
    non_crossing_counts = np.bincount(
        first_section[n_overlaps == 1], minlength=len(starts)
    )

    crossing = np.flatnonzero(n_overlaps > 1)
    token_indices = np.repeat(crossing, n_overlaps[crossing])
    section_indices = concat_ranges(first_section[crossing], n_overlaps[crossing])
    overlap_chars = np.minimum(tokens.ends[token_indices], ends[section_indices])
    overlap_chars -= np.maximum(tokens.starts[token_indices], starts[section_indices])
    if rule == "split":
        weights = (
            overlap_chars / np.bincount(token_indices, overlap_chars)[token_indices]
        )
    else:
        sort_key = {
            "largest": -overlap_chars,
            "first": section_indices,
            "last": -section_indices,
        }[rule]
        weights = np.zeros(len(section_indices))
        weights[
            np.lexsort((section_indices, sort_key, token_indices))[
                run_starts(token_indices)
            ]
        ] = 1
    return (
        non_crossing_counts + np.bincount(section_indices, weights, len(starts)),
        n_overlaps,
    )
