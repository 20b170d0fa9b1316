"""Helpers to represent word spans as rows, join them to their texts, and remove them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from spokewise.llm.arrays import (
    chunk_bounds,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    to_binary,
)
from spokewise.llm.documents import DOCUMENT_KEY_TYPE
from spokewise.llm.fingerprints import Texts, Words

SPAN = f"doc {DOCUMENT_KEY_TYPE}, first_word int, end_word int"


def span_columns(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Build the ``SPAN`` columns from chunk-relative word indices."""
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return {
        "doc": chunk["doc"].take(doc_indices),
        "first_word": pa.array(starts - words.offsets[doc_indices], pa.int32()),
        "end_word": pa.array(ends - words.offsets[doc_indices], pa.int32()),
    }


def word_bounds(spans: pa.Array, words: Words) -> list[np.ndarray]:
    """Return the starts and ends of each text's spans as chunk-relative word indices."""
    doc_offsets = words.offsets[
        counts_to_row_indices(spans.value_lengths().fill_null(0).to_numpy())
    ]
    return [
        doc_offsets + spans.flatten().field(name).to_numpy()
        for name in ("first_word", "end_word")
    ]


def texts_with_spans(
    texts: DataFrame, spans: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join ``texts`` to each document's list of ``spans``, including their extra columns."""
    span = struct("first_word", "end_word", *extra_columns)
    spans_by_doc = spans.groupBy("doc").agg(collect_list(span).alias("spans"))
    return texts.join(spans_by_doc.hint("shuffle_hash"), "doc")


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans, returning ``n_removed_words`` and the remaining ``text``."""
    return pa.concat_arrays(
        [_cut(texts[start:end], spans[start:end]) for start, end in chunk_bounds(texts)]
    )


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Delete the words covered by spans, keeping one separator between the remaining words."""
    data = Texts(texts)
    words = Words(data)
    bounds = word_bounds(spans, words)
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(words) + 1) for indices in bounds
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = row_sums(is_removed, words.offsets)

    # Remove each word with its trailing whitespace, but keep the first line break in a removed run.
    removed_words = np.flatnonzero(is_removed)
    doc_indices = counts_to_row_indices(n_removed)
    next_starts = np.append(words.starts[1:], len(data.bytes))[removed_words]
    lengths = (
        np.minimum(next_starts, data.offsets[doc_indices + 1])
        - words.starts[removed_words]
    )
    removed_positions = concat_ranges(words.starts[removed_words], lengths)
    keep_mask = np.ones(len(data.bytes), bool)
    keep_mask[removed_positions] = False
    keep_mask[_line_breaks_to_keep(data, removed_positions)] = True

    remaining = to_binary(
        data.bytes[keep_mask], counts_to_offsets(keep_mask)[data.offsets]
    ).cast(pa.string())
    text = remaining.take(
        pa.array(np.arange(len(remaining)), mask=np.asarray(texts.is_null()))
    )
    return pa.record_batch(
        {"n_removed_words": n_removed, "text": text}
    ).to_struct_array()


def _line_breaks_to_keep(data: Texts, removed_positions: np.ndarray) -> np.ndarray:
    """Return the byte position of the first line break in each removed run that starts mid-line."""
    is_run_start = np.isin(removed_positions, data.offsets)
    is_text_start = is_run_start.copy()
    is_run_start |= np.diff(removed_positions, prepend=-2) > 1
    starts = np.flatnonzero(is_run_start)
    breaks = np.flatnonzero(data.bytes[removed_positions] == ord("\n"))
    runs_with_break, first_breaks = np.unique(
        starts[np.searchsorted(starts, breaks, "right") - 1], True
    )
    is_mid_line = ~is_text_start[runs_with_break] & (
        data.bytes[removed_positions[runs_with_break] - 1] != ord("\n")
    )
    return removed_positions[breaks[first_breaks[is_mid_line]]]
