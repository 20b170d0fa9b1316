"""Find every run of words that also occurs in an earlier document, without one row per word.

Each run is a sliding window with one MinHash band, its minimum shingle, so identical runs always
collide. Adjacent runs usually have the same minimum and are grouped into one *candidate span*. A
span that occurs in full in an earlier document is a duplicate with no further checks. Runs are
compared individually only where different spans collide, as at the two ends of a copied passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from spokewise.llm.arrays import iter_chunks, concat_ranges, run_starts
from spokewise.llm.collisions import hash_join, find_colliding_bands
from spokewise.llm.documents import salted_join, workspace
from spokewise.llm.fingerprints import RollingHash, Texts, Words
from spokewise.llm.minhash import sliding_minima
from spokewise.llm.spans import SPAN, span_columns, texts_with_spans, word_bounds
from spokewise.storage.scratch import materialize, replace


def find_repeated_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return spans covering exactly the runs of ``min_words`` that occur in an earlier document.

    ``texts`` has ``doc`` and ``text``, which is compared after ASCII lowercasing. Spans may
    overlap, and each one's ``source`` is the first document that contains the whole span.
    """
    with workspace(texts.sparkSession) as keep:
        candidates = materialize(_build_candidate_spans(texts, min_words))
        # Most bands occur only once, so filter them out with a simple count before any sorting.
        candidates = replace(candidates, _filter_colliding_spans(candidates))
        candidates = replace(candidates, _with_source(candidates))
        runs = materialize(
            _expand_to_runs(
                texts,
                _filter_colliding_spans(candidates.filter("doc = source")),
                min_words,
            )
        )
        spans = candidates.drop("band").unionByName(
            hash_join(runs, _find_repeated_fingerprints(runs), "wording")
        )
        return keep(spans.filter("doc != source").drop("wording"))


def _filter_colliding_spans(spans: DataFrame) -> DataFrame:
    return hash_join(spans, find_colliding_bands(spans, ["band"], np.asarray), "band")


def _find_repeated_fingerprints(spans: DataFrame) -> DataFrame:
    """Return the duplicated fingerprints, each with its first document as ``source``."""
    source = when(count("*") > 1, F.min("doc")).alias("source")
    return spans.groupBy("wording").agg(source).dropna()


def _with_source(spans: DataFrame) -> DataFrame:
    first_docs = spans.groupBy("wording").agg(F.min("doc").alias("source"))
    return salted_join(spans, first_docs, ["wording"])


def _build_candidate_spans(texts: DataFrame, min_words: int) -> DataFrame:
    # Shingle size does not affect results: shorter shingles give fewer spans but more collisions.
    shingle_size = (min_words + 1) // 2

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(Texts(chunk["text"], lower_ascii=True))
            shingles, shingle_starts, text_indices = words.windows(shingle_size)
            runs = np.flatnonzero(
                shingle_starts + min_words <= words.offsets[text_indices + 1]
            )
            bands = sliding_minima(shingles, min_words - shingle_size + 1)[runs].view(
                np.int64
            )
            span_offsets = np.union1d(run_starts(bands), run_starts(text_indices[runs]))
            starts = shingle_starts[runs[span_offsets]]
            ends = starts + np.diff(span_offsets, append=len(runs)) + min_words - 1
            yield pa.record_batch(
                _fingerprint_spans(chunk, words, starts, ends)
                | {"band": bands[span_offsets]}
            )

    return texts.mapInArrow(extract_spans, f"{SPAN}, wording long, band long")


def _expand_to_runs(texts: DataFrame, spans: DataFrame, min_words: int) -> DataFrame:
    """Re-read the texts to expand the given spans into their individual runs."""

    def expand_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(Texts(chunk["text"], lower_ascii=True))
            span_starts, span_ends = word_bounds(chunk["spans"], words)
            starts = concat_ranges(span_starts, span_ends - span_starts - min_words + 1)
            yield pa.record_batch(
                _fingerprint_spans(chunk, words, starts, starts + min_words)
            )

    return texts_with_spans(texts, spans).mapInArrow(
        expand_spans, f"{SPAN}, wording long"
    )


def _fingerprint_spans(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Build the span columns, adding each span's content fingerprint as ``wording``."""
    fingerprints = RollingHash(words.fingerprints).between(starts, ends).view(np.int64)
    return span_columns(chunk, words, starts, ends) | {"wording": fingerprints}
