"""Quality filtering by the likelihood ratio of hashed n-grams.

Words, runs of punctuation and their bigrams are hashed into buckets. One multinomial over the
buckets is fitted to trusted text and one to the raw corpus, as in Xie et al., "Data Selection
for Language Models via Importance Resampling" (2023). A document's score is its mean log ratio
per n-gram: near 0 if it resembles both, and strongly negative if it resembles only the raw corpus.

No text is shuffled. Tasks emit bucket counts, and one log ratio per bucket is broadcast back.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from spokewise.llm.arrays import chunk_bounds, iter_chunks, coverage_mask, row_sums
from spokewise.llm.documents import doc_id, workspace
from spokewise.llm.fingerprints import SPLIT_PUNCTUATION, Texts, Words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# Text is rejected if its n-grams are, on average, 20% less likely in trusted text.
MIN_SCORE = -0.22

# Log ratios are summed as fixed-point integers so a score does not depend on neighbouring rows.
_UNITS_PER_NAT = 1 << 20
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, score double"""


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_trusted: int = 200_000
) -> DataFrame:
    """Return the documents with at least one good label and no bad or toxic label.

    At most ``max_trusted`` ids are sampled by hash, which bounds the broadcast size.
    """
    is_trusted = (F.min("quality") == 1) & (coalesce(F.max("toxic"), lit(0)) == 0)
    trust_flags = labels.groupBy("doc_id").agg(is_trusted.alias("trusted"))
    trusted_ids = trust_flags.filter("trusted").select(col("doc_id").alias("id"))
    sampled_ids = trusted_ids.orderBy(xxhash64("id"), "id").limit(max_trusted)
    return docs.join(
        broadcast(sampled_ids), docs["doc_id"] == sampled_ids["id"], "left_semi"
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 1 << 16, smoothing: float = 2.0
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to that in ``raw``.

    The raw counts are scaled to the target's total before ``smoothing`` is added to both, so a
    bucket with low counts has a log ratio near 0. If either table has no words, all are 0.
    """
    target_counts = _bucket_counts(target, n_buckets)
    raw_counts = _bucket_counts(raw, n_buckets)
    if not raw_counts.any():
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def score_documents(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Compute quality metrics and a keep flag for each row of ``docs``, using only its text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that equal an earlier line), ``n_repeat_words`` (words in a repeated 5-word window),
    ``base_failed`` (under 10 words, or over 20% repeated), ``kept`` and ``score``.

    A null or blank text has counts of 0 and a null score, and fails. A score equal to
    ``min_score`` is kept. Texts are never truncated. Null and duplicate ids pass through,
    other columns are ignored, and empty input produces empty output.
    """
    result = _make_scoring_udf(docs, log_ratios, min_score)(col("text").cast("string"))
    return docs.select(doc_id(), result.alias("verdict")).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as ``kept``, with all their columns."""
    return docs.filter(
        _make_scoring_udf(docs, log_ratios, min_score)(col("text").cast("string"))[
            "kept"
        ]
    )


def _ngram_buckets(
    texts: Texts, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and per-text offsets, first for unigrams and then for bigrams."""
    tokens = Words(texts, SPLIT_PUNCTUATION)
    bigrams, starts, _ = tokens.windows(2)
    yield (tokens.fingerprints % np.uint64(n_buckets)).view(np.int64), tokens.offsets
    yield (bigrams % np.uint64(n_buckets)).view(np.int64), np.searchsorted(
        starts, tokens.offsets
    )


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_chunks(batches):
            for bucket_ids, _ in _ngram_buckets(Texts(chunk["text"]), n_buckets):
                counts += np.bincount(bucket_ids, minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
        )

    texts = docs.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(count_ngrams, "bucket long, ngrams long")
    with workspace(docs.sparkSession):
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("ngrams").alias("ngrams"))
            .toArrow()
        )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def _make_scoring_udf(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float
) -> Callable[[Column], Column]:
    scaled_log_ratios = np.rint(log_ratios * _UNITS_PER_NAT).astype(np.int32)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(scaled_log_ratios)

    @arrow_udf(_VERDICT_SCHEMA)
    def score_batch(column: pa.Array) -> pa.Array:
        chunks = (Texts(column[start:end]) for start, end in chunk_bounds(column))
        return pa.concat_arrays(
            [_score_texts(chunk, broadcast_ratios.value, min_score) for chunk in chunks]
        )

    return score_batch


def _score_texts(
    texts: Texts, scaled_log_ratios: np.ndarray, min_score: float
) -> pa.StructArray:
    words = Words(texts)
    n_words = np.diff(words.offsets)
    n_repeat_words = _count_repeated_words(words)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    log_ratio_sums = n_ngrams = 0
    for bucket_ids, offsets in _ngram_buckets(texts, len(scaled_log_ratios)):
        log_ratio_sums += row_sums(scaled_log_ratios[bucket_ids], offsets)
        n_ngrams += np.diff(offsets)
    score = log_ratio_sums / np.maximum(n_ngrams, 1) / _UNITS_PER_NAT
    n_continuation_bytes = _count_flags_per_text(texts, texts.bytes >> 6 == 0b10)
    fields = {
        "n_words": n_words,
        "word_chars": row_sums(words.ends - words.starts, words.offsets)
        - n_continuation_bytes,
        "n_symbols": _count_flags_per_text(
            texts, texts.translated(_IS_SYMBOL).view(bool)
        ),
        "n_dup_lines": _count_repeated_lines(words),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (score >= min_score),
        "score": pa.array(score, mask=n_ngrams == 0),
    }
    return pa.record_batch(fields).to_struct_array()


def _count_flags_per_text(texts: Texts, flags: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), texts.offsets))


def _count_repeated_words(words: Words) -> np.ndarray:
    window_hashes, starts, text_indices = words.windows(REPEAT_WINDOW)
    per_text_keys = window_hashes + text_indices.view(np.uint64)
    _, inverse, counts = np.unique(
        per_text_keys, return_inverse=True, return_counts=True
    )
    return row_sums(
        coverage_mask(starts[counts[inverse] > 1], REPEAT_WINDOW, len(words)),
        words.offsets,
    )


def _count_repeated_lines(words: Words) -> np.ndarray:
    texts = words.texts
    is_newline = texts.bytes == ord("\n")
    bounds = texts.cut(is_newline)
    has_word = np.diff(np.searchsorted(words.starts, bounds)) > 0
    starts = bounds[:-1][has_word]
    ends = bounds[1:][has_word]
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    per_text_keys = texts.fingerprints(
        starts, ends - is_newline[ends - 1]
    ) + text_indices.view(np.uint64)
    _, first_occurrences = np.unique(per_text_keys, return_index=True)
    return np.bincount(
        np.delete(text_indices, first_occurrences), minlength=len(texts.offsets) - 1
    )
