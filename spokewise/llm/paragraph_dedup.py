"""Remove duplicate and near-duplicate passages using paragraph-level MinHash LSH.

Paragraphs that collide in a band are verified by exact Jaccard similarity and grouped into
connected components. Only the first paragraph of each component is retained.

Paragraph matching misses passages pasted into the middle of a paragraph or across short ones. To
catch these, every sliding window of ``min_words`` words is also checked, and removed if it appears
verbatim in an earlier document (see :mod:`spokewise.llm.repeated_runs`). Edited passages made of
short paragraphs are detected by computing signatures over runs of paragraphs (see
:mod:`spokewise.llm.paragraph_runs`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    first,
    struct,
    when,
)

from spokewise.llm.arrays import iter_chunks, from_lists, to_binary, to_lists
from spokewise.llm.collisions import hash_join, find_colliding_bands
from spokewise.llm.documents import (
    document_key,
    id_from_key,
    salted_join,
    valid_text,
    workspace,
)
from spokewise.llm.fingerprints import Texts, Words, set_digests
from spokewise.llm.linking import (
    MAX_ODDNESS,
    generate_node_id,
    find_similar_groups,
    with_roots,
)
from spokewise.llm.minhash import Banding, band_keys, tune_banding
from spokewise.llm.paragraph_runs import find_similar_runs
from spokewise.llm.repeated_runs import find_repeated_runs
from spokewise.llm.spans import (
    SPAN,
    span_columns,
    texts_with_spans,
    without_spans,
    word_bounds,
)
from spokewise.storage.scratch import materialize


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    min_percent: int = 75,
    recall: float = 0.99,
) -> DataFrame:
    """Return each row's ``text`` with duplicates of earlier passages removed.

    A paragraph is a line of at least ``min_words`` words. Two paragraphs are near-duplicates if
    their ASCII-lowercased shingles have a Jaccard similarity of at least ``min_percent``. A pair
    exactly at the threshold is detected with probability ``recall``. A passage copied verbatim from
    an earlier document is removed, from its first word to its last, if and only if it has at least
    ``min_words`` words. Also returns ``doc_id``, ``n_removed_words`` and ``source_doc_id``, the
    earliest source document of any removed passage.

    Shorter lines are compared in minimal runs of at least ``min_words`` words. When a run is
    similar to an earlier one, its lines count as matched, except for leading and trailing lines
    that are mostly unshared. Adjacent matched lines are removed if they total at least
    ``min_words`` words.

    Documents are ordered by id, with nulls last and ties broken by text hash. Rows with the same id
    and text are treated as one document and get the same result. Null, empty and short texts are
    unchanged, and long texts are searched in full. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 1 <= shingle_words < min_words:
        raise ValueError("shingle_words must be positive and below min_words")
    banding = tune_banding(min_percent / 100, recall)
    texts = docs.select(document_key(), valid_text())
    with workspace(docs.sparkSession) as persist_result:
        duplicates = _find_repeated_paragraphs(
            texts, min_words, shingle_words, min_percent, banding
        )
        spans = duplicates.unionByName(find_repeated_runs(texts, min_words))
        spans = spans.unionByName(
            find_similar_runs(texts, min_words, shingle_words, min_percent, banding)
        )
        removals = persist_result(
            spans.groupBy("doc").agg(
                collect_set(struct("first_word", "end_word")).alias("spans"),
                id_from_key(F.min("source")).alias("source_doc_id"),
            )
        )
    joined = texts.join(removals.hint("shuffle_hash"), "doc", "left")
    removal_result = arrow_udf(without_spans, "n_removed_words long, text string")(
        "text", "spans"
    )
    cleaned = joined.select(
        id_from_key(col("doc")).alias("doc_id"),
        "source_doc_id",
        removal_result.alias("cut"),
    )
    return cleaned.select("doc_id", "cut.n_removed_words", "source_doc_id", "cut.text")


def _find_repeated_paragraphs(
    texts: DataFrame,
    min_words: int,
    shingle_words: int,
    min_percent: int,
    banding: Banding,
) -> DataFrame:
    """Return all but the first paragraph of each component, with the first's document as ``source``."""
    with workspace(texts.sparkSession) as persist_result:
        paragraphs = materialize(
            _paragraph_signatures(texts, min_words, shingle_words, banding)
        )
        distinct_paragraphs = paragraphs.groupBy("digest").agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            *[first(name).alias(name) for name in ("size", "bands")],
        )
        nodes = materialize(
            distinct_paragraphs.select(
                "*", generate_node_id(MAX_ODDNESS - col("copies"))
            )
        )

        bands = nodes.select(explode("bands").alias("signature"), "node", "size")
        colliding_bands = find_colliding_bands(
            nodes, ["bands"], lambda lists: from_lists(lists)[0]
        )
        postings = materialize(
            hash_join(bands, colliding_bands.toDF("signature"), "signature")
        )
        candidates = nodes.join(postings.select("node").distinct(), "node", "left_semi")
        sets = materialize(_load_shingle_sets(texts, candidates, shingle_words))
        groups = find_similar_groups(
            sets, materialize(_with_shared_shingle_count(postings, sets)), min_percent
        )

        nodes_with_roots = materialize(with_roots(nodes.drop("size", "bands"), groups))
        canonical_span = when(F.sum("copies") > 1, F.min("place")).alias("kept")
        duplicate_nodes = salted_join(
            nodes_with_roots,
            nodes_with_roots.groupBy("root").agg(canonical_span).dropna(),
            ["root"],
        )
        occurrences = paragraphs.select("digest", "place")
        members = salted_join(
            occurrences, duplicate_nodes.select("digest", "kept"), ["digest"]
        )
        duplicates = members.filter("place != kept")
        return persist_result(
            duplicates.select("place.*", col("kept.doc").alias("source"))
        )


def _paragraph_signatures(
    texts: DataFrame, min_words: int, shingle_words: int, banding: Banding
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            text_buffer = Texts(chunk["text"], lower_ascii=True)
            words = Words(text_buffer)
            line_bounds = np.searchsorted(
                words.starts, text_buffer.cut(text_buffer.bytes == ord("\n"))
            )
            is_paragraph = np.diff(line_bounds) >= min_words
            starts = line_bounds[:-1][is_paragraph]
            ends = line_bounds[1:][is_paragraph]
            shingles, offsets = words.shingle_sets(starts, ends, shingle_words)
            row_offsets = np.arange(len(offsets))
            bands = band_keys(shingles, offsets, banding)
            columns = {
                "size": np.diff(offsets),
                "digest": to_binary(set_digests(shingles, offsets), row_offsets),
                "bands": to_lists(bands.ravel(), row_offsets * banding.bands),
            }
            yield pa.record_batch(span_columns(chunk, words, starts, ends) | columns)

    signatures = texts.mapInArrow(
        compute_signatures, f"{SPAN}, size long, digest binary, bands array<long>"
    )
    span = struct("doc", "first_word", "end_word").alias("place")
    return signatures.select(span, "size", "digest", "bands")


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle sets from the texts, only for paragraphs with a band collision."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(Texts(chunk["text"], lower_ascii=True))
            shingles, offsets = words.shingle_sets(
                *word_bounds(chunk["spans"], words), shingle_words
            )
            nodes = chunk["spans"].flatten().field("node")
            yield pa.record_batch(
                {"node": nodes, "tokens": to_lists(shingles, offsets)}
            )

    candidate_texts = texts_with_spans(
        texts, candidates.select("place.*", "node"), "node"
    ).drop("doc")
    return candidate_texts.mapInArrow(
        compute_shingles, "node long, tokens array<long>"
    ).dropDuplicates(["node"])


def _with_shared_shingle_count(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each set's shared shingle count as ``reach``, used to prune heavily edited copies."""
    by_token = sets.select("node", explode("tokens").alias("token")).groupBy("token")
    unshared_tokens = by_token.agg(
        when(count("*") == 1, F.min("node")).alias("node")
    ).dropna()
    with_unshared_counts = postings.join(
        unshared_tokens.groupBy("node").count(), "node", "left"
    ).fillna(0)
    return with_unshared_counts.withColumn("reach", col("size") - col("count")).drop(
        "count"
    )
