"""Store a corpus as token ids in binary files, with random access by token position.

A ``.dac`` file is a sequence of segments, each holding whole documents. A segment consists of
``MAGIC``, the document count, a table of document ids and end offsets, and the tokens as directly
addressable codes. The manifest lists each segment's ``file``, ``offset``, ``length`` and
``first_token``.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from spokewise.llm import dac
from spokewise.llm.arrays import iter_chunks, run_starts, to_binary
from spokewise.llm.documents import doc_id, valid_text, workspace
from spokewise.llm.encoding import Tokens, broadcast_encoder
from spokewise.llm.files import (
    MANIFEST,
    create_file,
    prepare_output_folder,
    open_file,
    read_manifest,
)
from spokewise.operators.prefix_sums import add_running_sums
from spokewise.operators.sizing import shuffle_partitions
from spokewise.storage.scratch import materialize

MAGIC = b"TOKDAC01"
# Bin positions into cells of 2^20 tokens so that they can be matched to segments by an equi-join.
_CELL_BITS = 20
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("end", "<u4")])
_SEGMENTS_SCHEMA = (
    "file string, part long, offset long, length long, n_docs long, n_tokens long"
)


class Segment:
    """Reader for one segment, backed by a segment-relative ``read(offset, length)`` function."""

    def __init__(self, read: Callable[[int, int], bytes]):
        header = read(0, 16)
        if header[:8] != MAGIC:
            raise ValueError("not a segment of a token store")
        self._read = read
        self._table_bytes = (
            int.from_bytes(header[8:], "little") * _DOCUMENT_DTYPE.itemsize
        )
        codes_offset = len(header) + self._table_bytes
        self.tokens = dac.DacReader(
            lambda offset, length: read(codes_offset + offset, length)
        )

    @classmethod
    def in_file(cls, file: pa.NativeFile, start: int) -> "Segment":
        """Return the segment at byte offset ``start`` of an open file."""
        return cls(lambda offset, length: file.read_at(length, start + offset))

    def documents(self) -> np.ndarray:
        """Read each document's ``doc_id``, ``has_id`` flag and ``end`` token offset."""
        return np.frombuffer(self._read(16, self._table_bytes), _DOCUMENT_DTYPE)


def write_tokens(
    docs: DataFrame, folder: str, end_id: int = 0, tokenizer_path: str | None = None
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write the ids ordered by ``doc_id``.

    Null text is treated as empty and produces only the end id. Null ids sort last. Every row is
    stored, and rows with duplicate ids are ordered by text hash. Other columns are ignored, and
    empty input produces an empty store. Fails if the folder already contains a store.
    """
    spark = docs.sparkSession
    folder, encoder = prepare_output_folder(spark, folder), broadcast_encoder(
        spark, tokenizer_path
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name, stream = create_file(folder, ".dac")
        location = {"file": file_name, "part": TaskContext.get().partitionId()}
        segments = []
        with stream:
            for chunk in chain([first_chunk], chunks):
                tokens = _with_end_ids(encoder().tokens(chunk["text"]), end_id)
                data = _serialize_segment(chunk["doc_id"], tokens)
                sizes = {
                    "length": len(data),
                    "n_docs": len(chunk),
                    "n_tokens": len(tokens.ids),
                }
                segments.append({**location, "offset": stream.tell(), **sizes})
                stream.write(data)
        yield pa.RecordBatch.from_pylist(segments)

    # The input partition id is the last range key, so even duplicate rows can be split across tasks.
    tiebreakers = [
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    ]
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    repartitioned = docs.select(
        doc_id(), valid_text(), *tiebreakers
    ).repartitionByRange(*sort_keys, "origin")
    texts = repartitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    with workspace(spark):
        segments = materialize(texts.mapInArrow(write_partition, _SEGMENTS_SCHEMA))
        with_end_token = add_running_sums(
            segments, {"end_token": col("n_tokens")}, ["part", "offset"]
        )
        first_token = (col("end_token") - col("n_tokens")).alias("first_token")
        with_end_token.select(*segments.columns, first_token).write.parquet(
            f"{folder}/{MANIFEST}"
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (first token position), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the layout a training loader memory-maps.
    """

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["path"]) as file:
                segment = Segment.in_file(file, entry["offset"])
                table, ids = segment.documents(), segment.tokens.between(
                    0, len(segment.tokens)
                )
            offsets = np.append(0, table["end"]).astype(np.int64)
            columns = {
                "doc_id": pa.array(table["doc_id"].copy(), mask=table["has_id"] == 0),
                "start": entry["first_token"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(ids.astype("<u4", copy=False), offsets),
            }
            yield pa.record_batch(columns)

    segments = read_manifest(spark, folder).select("path", "offset", "first_token")
    repartitioned = segments.repartition(shuffle_partitions(segments))
    return repartitioned.mapInArrow(
        read_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token`` at each in-range ``position``, reading only a few bytes per lookup."""

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_positions = batch["position"].to_numpy()
            segment_starts = batch["first_token"].to_numpy()
            first_rows = run_starts(segment_starts)
            tokens = []
            for first_row, indices in zip(
                first_rows, np.split(batch_positions - segment_starts, first_rows[1:])
            ):
                with open_file(batch["path"][first_row].as_py()) as file:
                    codes = Segment.in_file(
                        file, batch["offset"][first_row].as_py()
                    ).tokens
                    tokens += [codes[index] for index in indices.tolist()]
            yield pa.record_batch(
                {"position": batch_positions, "token": pa.array(tokens, pa.int64())}
            )

    position = col("position")
    first_token = col("first_token")
    last_token = first_token + col("n_tokens") - 1
    cell = explode(
        sequence(
            shiftright(first_token, _CELL_BITS), shiftright(last_token, _CELL_BITS)
        )
    )
    segment_cells = read_manifest(positions.sparkSession, folder).withColumn(
        "cell", cell
    )
    requested = positions.select(position.cast("long"))
    candidates = requested.withColumn("cell", shiftright(position, _CELL_BITS)).join(
        segment_cells, "cell"
    )
    matched = candidates.filter(position.between(first_token, last_token)).select(
        position, first_token, "path", "offset"
    )
    return matched.sortWithinPartitions(position).mapInArrow(
        fetch_tokens, "position long, token long"
    )


def _with_end_ids(tokens: Tokens, end_id: int) -> Tokens:
    ids = np.insert(tokens.ids, tokens.offsets[1:], end_id)
    return Tokens(ids, tokens.offsets + np.arange(len(tokens.offsets)))


def _serialize_segment(doc_ids: pa.Array, tokens: Tokens) -> bytes:
    table = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    table["doc_id"] = doc_ids.fill_null(0).to_numpy()
    table["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    table["end"] = tokens.offsets[1:]
    return (
        MAGIC
        + len(table).to_bytes(8, "little")
        + table.tobytes()
        + dac.encode(tokens.ids)
    )
