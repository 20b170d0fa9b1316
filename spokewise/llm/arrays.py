"""Helpers for ragged NumPy arrays (flat values plus offsets) and conversion to and from Arrow."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target text size per chunk. Kernels need about twenty times their input size in memory.
CHUNK_BYTES = 1 << 21
# Per-row overhead added to the text size, which keeps a chunk below 65,536 rows.
ROW_BYTES = 64


def chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges of about ``CHUNK_BYTES`` each. Long texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = run_starts(counts_to_offsets(sizes)[:-1] // CHUNK_BYTES)
    return pairwise([*starts.tolist(), len(texts)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of bounded text size."""
    for batch in batches:
        for start, end in chunk_bounds(batch[column]):
            yield batch.slice(start, end - start)


def iter_key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield each group of consecutive rows with the same integer ``key``, even across batches."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*run_starts(keys).tolist(), len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(iter_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat values, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's integer or boolean values. Empty rows sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of size ``length`` that is true for ``width`` positions from each start."""
    mask = np.zeros(length, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column. Spark has no unsigned types, so uint64 is viewed as int64."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, which must not contain nulls."""
    return pc.list_flatten(column).to_numpy(), counts_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column with each row's values packed contiguously."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Call this on the driver, not in a task."""
    return to_arrow_schema(StructType.fromDDL(ddl))
