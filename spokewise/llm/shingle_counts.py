"""Find each document's shared shingles and their document frequencies.

This is equivalent to an explode, a count per shingle and a join back, but runs on packed arrays
because one row per shingle would be ten times the size of the corpus. Each chunk of documents emits
one partial count per distinct shingle to that shingle's bucket. This bounds skew: even a shingle
that occurs in every document produces at most one entry per chunk. Only the counts of shared
shingles are shuffled back to the chunk, and most shingles are not shared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokewise.llm.arrays import (
    iter_chunks,
    from_binary,
    counts_to_offsets,
    counts_to_row_indices,
    row_sums,
    run_starts,
    to_binary,
    to_lists,
)
from spokewise.llm.documents import DOCUMENT_KEY_TYPE, document_key
from spokewise.llm.fingerprints import Texts, Words, set_digests
from spokewise.operators.sizing import estimated_bytes, shuffle_partitions

# Stored input bytes per bucket, which yields about a million partial counts.
BUCKET_BYTES = 1 << 22
# Caps per shuffle partition, for inputs whose size Spark can only overestimate.
MAX_BUCKETS_PER_PARTITION = 64
MAX_TASKS_PER_PARTITION = 4
MAX_COUNT = np.iinfo(np.uint16).max

# A packed row is either a count row (entries of a shingle, one document in the chunk that contains
# it, and a count) or its chunk's document row: the list of documents, plus the (shingle, document)
# pairs that the count rows omit.
_DOCUMENT_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, size long, digest binary"
_PACKED_SCHEMA = f"""bucket int, chunk long, shingles binary, holders binary, counts binary,
    documents array<struct<{_DOCUMENT_SCHEMA}>>"""


def find_shared_shingles(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Find the shared ``width``-word shingles of each row of ``docs``, with A-Z lower-cased.

    Returns one row per input row with ``doc``, the shingle set's ``size`` and ``digest``, its
    shared shingles as ``tokens``, and their ``levels``: one byte each, holding log2 of the document
    frequency, capped at 15. Tokens are sorted by level and then by fingerprint. The token list is
    empty if less than ``min_percent`` of the set is shared.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    max_buckets = MAX_BUCKETS_PER_PARTITION * shuffle_partitions(docs)
    n_buckets = max(cores, min(estimated_bytes(docs) // BUCKET_BYTES, max_buckets))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(iter_chunks(batches)):
            yield from _count_chunk_shingles(
                chunk, (TaskContext.get().partitionId(), chunk_index), width, n_buckets
            )

    def assign_counts(rows: pa.Table) -> pa.Table:
        return _assign_counts_to_documents(rows, min_percent)

    texts = docs.select(document_key(), col("text").cast("string"))
    # Sort so that a retried task builds the same chunks, regardless of input row order.
    partial_counts = texts.sortWithinPartitions("doc.id", "doc.text_hash").mapInArrow(
        count_partition, _PACKED_SCHEMA
    )
    # Buckets are few and equally sized, so round-robin assignment balances better than hashing.
    n_tasks = min(n_buckets, MAX_TASKS_PER_PARTITION * shuffle_partitions(docs))
    repartitioned = partial_counts.repartitionById(n_tasks, "bucket")
    totals = repartitioned.groupBy("bucket").applyInArrow(_total, _PACKED_SCHEMA)
    return totals.groupBy("chunk").applyInArrow(
        assign_counts, f"{_DOCUMENT_SCHEMA}, tokens array<long>, levels binary"
    )


def _count_chunk_shingles(
    chunk: pa.RecordBatch, chunk_key: tuple[int, int], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    words = Words(Texts(chunk["text"], lower_ascii=True))
    shingles, offsets = words.shingle_sets(words.offsets[:-1], words.offsets[1:], width)
    sizes = np.diff(offsets)
    digests = to_binary(set_digests(shingles, offsets), np.arange(len(offsets)))
    documents = pa.record_batch({"doc": chunk["doc"], "size": sizes, "digest": digests})
    document_list = to_lists(documents.to_struct_array(), np.array([0, len(chunk)]))

    order = np.argsort(shingles)
    shingles, doc_indices = (
        shingles[order],
        counts_to_row_indices(sizes).astype(np.uint16)[order],
    )
    first_indices = run_starts(shingles)
    counts = np.zeros(len(shingles), np.uint16)
    counts[first_indices] = np.diff(first_indices, append=len(shingles))

    def pack_batch(
        bucket_ids,
        indices: np.ndarray,
        row_offsets: np.ndarray,
        documents_column: pa.Array,
    ):
        columns = {"shingles": shingles, "holders": doc_indices, "counts": counts}
        chunk_ids = np.full(len(bucket_ids), chunk_key[0] << 32 | chunk_key[1])
        return pa.record_batch(
            {"bucket": pa.array(bucket_ids, pa.int32()), "chunk": chunk_ids}
            | {
                name: to_binary(values[indices], row_offsets)
                for name, values in columns.items()
            }
            | {"documents": documents_column}
        )

    shingle_buckets = (shingles[first_indices] >> np.uint64(33)).view(
        np.int64
    ) * n_buckets >> 31
    bucket_starts = run_starts(shingle_buckets)
    duplicate_indices = np.flatnonzero(counts == 0)
    null_documents = pa.nulls(len(bucket_starts), document_list.type)
    yield pack_batch(
        shingle_buckets[bucket_starts],
        first_indices,
        np.append(bucket_starts, len(first_indices)),
        null_documents,
    )
    yield pack_batch(
        [hash(chunk_key) % n_buckets],
        duplicate_indices,
        np.array([0, len(duplicate_indices)]),
        document_list,
    )


def _split_documents_and_counts(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    return rows.filter(rows["documents"].is_valid()), rows.filter(
        rows["documents"].is_null()
    )


def _total(rows: pa.Table) -> pa.Table:
    """Replace a bucket's partial counts with totals, dropping shingles unique to one document."""
    document_rows, count_rows = _split_documents_and_counts(rows)
    shingles, offsets = from_binary(count_rows["shingles"], np.uint64)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    totals = np.bincount(shingle_ids, from_binary(count_rows["counts"], np.uint16)[0])
    counts = np.minimum(totals, MAX_COUNT).astype(np.uint16)[shingle_ids]
    doc_indices, _ = from_binary(count_rows["holders"], np.uint16)
    is_shared = counts > 1
    sizes = row_sums(is_shared, offsets)
    for name, values in {
        "shingles": shingles,
        "holders": doc_indices,
        "counts": counts,
    }.items():
        column = to_binary(values[is_shared], counts_to_offsets(sizes))
        count_rows = count_rows.set_column(
            count_rows.schema.get_field_index(name), name, column
        )
    return pa.concat_tables([document_rows, count_rows.filter(sizes > 0)])


def _assign_counts_to_documents(rows: pa.Table, min_percent: int) -> pa.Table:
    """Join the total shingle counts back to a chunk's documents."""
    document_row, _ = _split_documents_and_counts(rows)
    documents = pa.Table.from_struct_array(document_row["documents"][0].values)
    shingles, _ = from_binary(rows["shingles"], np.uint64)
    doc_indices, _ = from_binary(rows["holders"], np.uint16)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    totals = np.bincount(shingle_ids, from_binary(rows["counts"], np.uint16)[0])
    levels = np.log2(totals).astype(np.uint8)[shingle_ids]

    n_shared = np.bincount(doc_indices, minlength=len(documents))
    n_shared[100 * n_shared < min_percent * documents["size"].to_numpy()] = 0
    selected = np.flatnonzero(n_shared[doc_indices])
    selected = selected[
        np.lexsort((shingle_ids[selected], levels[selected], doc_indices[selected]))
    ]
    offsets = counts_to_offsets(n_shared)
    documents = documents.append_column("tokens", to_lists(shingles[selected], offsets))
    return documents.append_column("levels", to_binary(levels[selected], offsets))
