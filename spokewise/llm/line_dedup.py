"""Remove blocks of lines that a document shares with earlier documents.

Each line, and each minimal run of lines long enough to delete, is a blocking key. A key pairs a
document with the first document containing it or, if the key is rare, with every earlier one. A
large group of duplicates therefore yields one pair per member rather than all pairs. Pairs are
aligned with patience diff, using only line hashes. Texts are shuffled once, for the join with their
deletions.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    arrow_udf,
    asc_nulls_first,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    nvl2,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from spokewise.llm.arrays import (
    arrow_schema,
    from_lists,
    counts_to_offsets,
    counts_to_row_indices,
    to_lists,
)
from spokewise.llm.documents import (
    DOCUMENT_KEY_TYPE,
    doc_id,
    document_key,
    id_from_key,
    salted_join,
    workspace,
)
from spokewise.llm.fingerprints import RollingHash
from spokewise.llm.patience import common_blocks
from spokewise.storage.scratch import materialize

_ROWS_PER_BATCH = 512
_DELETIONS_SCHEMA = f"""doc {DOCUMENT_KEY_TYPE}, is_deleted array<boolean>,
    blocks array<struct<line: int, n_lines: int, source: {DOCUMENT_KEY_TYPE}, source_line: int>>"""


def remove_aligned_lines(
    docs: DataFrame, max_rare_doc_freq: int = 16, min_overlap_chars: int = 200
) -> DataFrame:
    """Remove lines duplicated from earlier documents.

    Returns ``doc_id``, ``n_lines``, ``n_removed_lines``, ``blocks`` and the deduplicated ``text``
    for every row.

    Lines are compared with leading and trailing whitespace trimmed. A document is aligned with
    every earlier document that shares a rare line, meaning one found in at most
    ``max_rare_doc_freq`` documents. Frequent lines produce a candidate pair only if a run of them,
    or all those first seen in the same document, meet the overlap threshold. This detects widely
    duplicated content without matching on a single line of boilerplate. Aligned lines are deleted
    from the later document if they total at least ``min_overlap_chars`` or make up all its content.
    ``blocks`` lists them by ``line`` (zero-based), ``n_lines``, ``source_doc_id`` and
    ``source_line``. Blocks already fully covered by earlier sources are omitted.

    Documents are ordered by id, with nulls last and ties broken by text hash. Rows with the same id
    and text are treated as one document and get the same result. A null text stays null and has no
    lines, and blank lines never produce a pair. Texts are never truncated. Other columns are
    ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as persist_result:
        hashed = materialize(_hash_lines(docs, min_overlap_chars))
        pairs = materialize(
            _find_overlapping_pairs(hashed, max_rare_doc_freq, min_overlap_chars)
        )
        deletions = persist_result(_align_lines(pairs, hashed, min_overlap_chars))

    lines = split("text", "\n")
    retained_lines = F.filter(lines, lambda _, index: ~col("is_deleted")[index])
    blocks = transform(
        "blocks",
        lambda block: struct(
            block["line"].alias("line"),
            block["n_lines"].alias("n_lines"),
            id_from_key(block["source"]).alias("source_doc_id"),
            block["source_line"].alias("source_line"),
        ),
    )
    n_removed = array_size(array_remove("is_deleted", False))
    # Deletions grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    texts = docs.select(doc_id(), document_key(), "text")
    joined = texts.join(deletions.hint("shuffle_hash"), "doc", "left")
    return joined.select(
        "doc_id",
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        coalesce(n_removed, lit(0)).cast("long").alias("n_removed_lines"),
        coalesce(blocks, array()).alias("blocks"),
        nvl2("is_deleted", array_join(retained_lines, "\n"), "text").alias("text"),
    )


def _hash_lines(docs: DataFrame, min_overlap_chars: int) -> DataFrame:
    @arrow_udf("array<struct<hash: long, chars: long>>")
    def blocking_keys_udf(hashes: pa.Array, line_lengths: pa.Array) -> pa.Array:
        return _blocking_keys(hashes, line_lengths, min_overlap_chars)

    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))
    texts = docs.filter(isnotnull("text"))
    hashed = texts.select(document_key(), lines.alias("lines")).select(
        "doc",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: F.length(line)).alias("chars"),
    )
    return hashed.dropDuplicates(["doc"]).withColumn(
        "keys", blocking_keys_udf("hashes", "chars")
    )


def _blocking_keys(
    hashes: pa.Array, line_lengths: pa.Array, min_overlap_chars: int
) -> pa.Array:
    """Return the distinct blocking keys of each document.

    There is a key for each non-blank line, and for the shortest run starting at that line that
    meets the overlap threshold.
    """
    (hashes, offsets), (line_lengths, _) = from_lists(hashes), from_lists(line_lengths)
    char_offsets = counts_to_offsets(line_lengths)
    doc_indices = counts_to_row_indices(np.diff(offsets))
    required_chars = np.minimum(np.diff(char_offsets[offsets]), min_overlap_chars)[
        doc_indices
    ]
    run_ends = np.searchsorted(char_offsets, char_offsets[:-1] + required_chars)
    nonblank_lines = np.flatnonzero(line_lengths)
    run_starts = nonblank_lines[
        run_ends[nonblank_lines] <= offsets[doc_indices[nonblank_lines] + 1]
    ]
    starts = np.append(nonblank_lines, run_starts)
    ends = np.append(nonblank_lines + 1, run_ends[run_starts])

    keys = RollingHash(hashes.view(np.uint64)).between(starts, ends).view(np.int64)
    _, unique_indices = np.unique(keys + doc_indices[starts], return_index=True)
    unique_indices = unique_indices[np.argsort(starts[unique_indices])]
    key_batch = pa.record_batch(
        {"hash": keys, "chars": char_offsets[ends] - char_offsets[starts]}
    ).take(unique_indices)
    return to_lists(
        key_batch.to_struct_array(), np.searchsorted(starts[unique_indices], offsets)
    )


def _find_overlapping_pairs(
    hashed: DataFrame, max_rare_doc_freq: int, min_overlap_chars: int
) -> DataFrame:
    doc_chars = aggregate(
        "chars", lit(0).cast("long"), lambda acc, length: acc + length
    )
    with_threshold = hashed.withColumn(
        "needed", least(doc_chars, lit(min_overlap_chars))
    )
    postings = with_threshold.select("doc", "needed", inline("keys"))
    key_cols = ["hash", "chars"]
    key_stats = postings.groupBy(key_cols).agg(
        F.min("doc").alias("source"), count("*").alias("holders")
    )
    shared_postings = materialize(
        salted_join(postings, key_stats.filter("holders > 1"), key_cols)
    )
    is_rare = col("holders") <= max_rare_doc_freq

    groups = (
        shared_postings.filter(is_rare)
        .groupBy(key_cols)
        .agg(collect_list("doc").alias("docs"))
    )
    groups = groups.select(sort_array("docs").alias("docs")).distinct()
    members = groups.select(explode("docs").alias("doc"), "docs")
    rare_key_pairs = members.select("doc", explode("docs").alias("source"))

    meets_threshold = F.sum("chars") >= F.min("needed")
    pair_overlaps = (
        shared_postings.filter(~is_rare)
        .groupBy("doc", "source")
        .agg(meets_threshold.alias("overlaps"))
    )
    frequent_key_pairs = pair_overlaps.filter(col("overlaps")).drop("overlaps")
    return (
        rare_key_pairs.unionByName(frequent_key_pairs).filter("source < doc").distinct()
    )


def _align_lines(
    pairs: DataFrame, hashed: DataFrame, min_overlap_chars: int
) -> DataFrame:
    """Align each document with its sources, streaming the document's row ahead of its source rows."""
    schema = arrow_schema(_DELETIONS_SCHEMA)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        groups = (group for _, group in groupby(rows, itemgetter("doc")))
        deletions = filter(
            None, (_compute_deletions(next(g), g, min_overlap_chars) for g in groups)
        )
        while chunk := list(islice(deletions, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sources = salted_join(
        pairs, hashed.select(col("doc").alias("source"), "hashes"), ["source"]
    )
    combined = hashed.drop("keys").unionByName(sources, allowMissingColumns=True)
    ordered = combined.repartition("doc").sortWithinPartitions(
        "doc", asc_nulls_first("source")
    )
    return ordered.mapInArrow(align_partition, _DELETIONS_SCHEMA)


def _compute_deletions(
    target: dict, sources: Iterable[dict], min_overlap_chars: int
) -> dict | None:
    line_lengths = target["chars"]
    required_chars = min(min_overlap_chars, sum(line_lengths))
    is_deleted = [False] * len(line_lengths)
    deleted_blocks = []
    for source in sources:
        blocks = common_blocks(source["hashes"], target["hashes"])
        block_chars = [
            sum(line_lengths[start : start + length]) for _, start, length in blocks
        ]
        if sum(block_chars) < required_chars:
            continue
        for (source_line, line, length), n_chars in zip(blocks, block_chars):
            if n_chars and not all(is_deleted[line : line + length]):
                is_deleted[line : line + length] = [True] * length
                deleted_blocks.append((line, length, source["source"], source_line))
    if not deleted_blocks:
        return None
    return {"doc": target["doc"], "is_deleted": is_deleted, "blocks": deleted_blocks}
