"""Read WARC records from ZIP-packaged web archives (WACZ) without extracting them.

Reading takes two steps, each returning a DataFrame. :func:`read_indexes` locates each archive's
indexes through its ZIP directory and returns the byte range of every record. The result can be
filtered or joined as usual. :func:`read_records` then fetches only those ranges, so multiple tasks
can read a large archive in parallel.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from spokewise.llm import warc
from spokewise.llm.archive_writer import PAGE_ID, REFERS_TO_PAGE_ID
from spokewise.llm.arrays import CHUNK_BYTES, arrow_schema
from spokewise.llm.files import MANIFEST, open_file, read_manifest
from spokewise.llm.zip_directory import (
    STORED,
    DamagedArchive,
    data_offset,
    iter_member_lines,
    members,
    read_exactly,
)
from spokewise.operators.sizing import shuffle_partitions
from spokewise.storage.paths import SharedPath

# Split size. Records that start in the same split of an archive go to one task and may share a read.
MAX_READ_BYTES = 1 << 22
# Coalesce ranges across gaps up to this size, since skipping them is not worth a second read.
MAX_GAP_BYTES = 1 << 16

_ROW_BYTES = 512
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_LOCATION_SCHEMA = "path string, member string, offset long, length long, url string"
_ENTRY_SCHEMA = f"{_LOCATION_SCHEMA}, mime string, problem string"
_RECORD_SCHEMA = f"""{_LOCATION_SCHEMA}, record_type string, record_id string, captured_at string, page_id string,
    refers_to string, refers_to_page_id string, payload_bytes long, payload_digest string,
    payload binary, problem string"""


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` from the folder's manifest, or all .wacz/.zip files if none."""
    if MANIFEST in SharedPath(spark, str(folder)).names():
        return read_manifest(spark, folder).select("path")
    pattern = "*.{[wW][aA][cC][zZ],[zZ][iI][pP]}"
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(str(folder), "binaryFile").select("path")


def read_indexes(archives_df: DataFrame) -> DataFrame:
    """Read all index entries: ``path``, ``member``, ``offset``, ``length``, ``url`` and ``mime``.

    Offsets are relative to the start of the ZIP file. A corrupt archive, a malformed index line, or
    a ZIP-compressed or unindexed WARC member produces a row with ``problem`` set and a null offset.
    """
    schema = arrow_schema(_ENTRY_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        return _to_record_batches(
            chain.from_iterable(map(_read_index_entries, paths)), schema
        )

    paths = archives_df.select("path").dropna()
    return paths.repartition(shuffle_partitions(paths)).mapInArrow(
        read_partition, _ENTRY_SCHEMA
    )


def read_records(entries_df: DataFrame) -> DataFrame:
    """Read the record for each row from :func:`read_indexes`, with its headers as columns.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. They are
    computed from ``payload``, or taken from the headers for revisit records, which have no payload.
    A corrupt record produces a row with ``problem`` set, and rows that already have it set pass
    through. Duplicate entries are read again, extra columns are ignored, and empty input returns
    no rows.
    """
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        file_records = (
            _read_file_records(path, group)
            for path, group in groupby(rows, itemgetter("path"))
        )
        return _to_record_batches(chain.from_iterable(file_records), schema)

    ranges_df = entries_df.select(
        "path", "member", "offset", "length", "url", "problem"
    )
    split_id = floor(col("offset") / MAX_READ_BYTES)
    partitioned_df = ranges_df.repartition(
        shuffle_partitions(ranges_df), "path", split_id
    )
    return partitioned_df.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_index_entries(path: str) -> Iterator[dict]:
    try:
        with open_file(path) as file:
            yield from (
                {"path": path, **entry} for entry in _read_archive_entries(file)
            )
    except DamagedArchive as error:
        yield {"path": path, "problem": str(error)}


def _read_archive_entries(file: pa.NativeFile) -> Iterator[dict]:
    zip_members = members(file)
    warcs = [
        member for member in zip_members if member.name.endswith((".warc", ".warc.gz"))
    ]
    warc_locations = {
        m.name.rpartition("/")[2]: (m, data_offset(file, m)) for m in warcs
    }
    unindexed = {member.name for member in warcs if member.size}
    for index in (
        member for member in zip_members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for line in iter_member_lines(file, index):
            if line.strip() and not line.startswith(b"!"):
                entry = _parse_index_entry(line, warc_locations)
                unindexed.discard(entry.get("member"))
                yield entry
    for name in sorted(unindexed):
        yield {"member": name, "problem": "the member has no index"}
    if not warcs:
        yield {"problem": "the archive has no WARC member"}


def _parse_index_entry(line: bytes, warc_locations: dict) -> dict:
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        member, member_offset = warc_locations[fields["filename"].rpartition("/")[2]]
        offset = int(fields["offset"])
        length = int(fields["length"])
    except (AttributeError, LookupError, OverflowError, TypeError, ValueError):
        return {"problem": "an index line does not locate a record"}
    entry = {"member": member.name} | {
        k: str(fields[k]) for k in ("url", "mime") if k in fields
    }
    if member.method != STORED:
        return entry | {
            "problem": "the member is compressed, so its ranges cannot be read"
        }
    if not 0 <= offset <= offset + length <= member.stored_size:
        return entry | {"problem": "the record lies outside its member"}
    return entry | {"offset": member_offset + offset, "length": length}


def _read_file_records(path: str, entries: Iterable[dict]) -> Iterator[dict]:
    """Read the sorted byte ranges of one archive, coalescing nearby ranges into a single read."""
    pending, end = [], 0
    with open_file(path) as file:
        for entry in entries:
            start = entry["offset"]
            if start is None or entry["length"] is None:
                yield entry | {"problem": entry["problem"] or "the entry has no range"}
                continue
            if pending and (
                start > end + MAX_GAP_BYTES
                or start >= pending[0]["offset"] + MAX_READ_BYTES
            ):
                yield from _read_coalesced_records(file, pending, end)
                pending = []
            pending.append(entry)
            end = max(end, start + entry["length"])
        if pending:
            yield from _read_coalesced_records(file, pending, end)


def _read_coalesced_records(
    file: pa.NativeFile, entries: list[dict], end: int
) -> Iterator[dict]:
    base_offset = min(entries[0]["offset"], file.size())
    data = read_exactly(file, base_offset, min(end, file.size()) - base_offset)
    for entry in entries:
        start = entry["offset"] - base_offset
        try:
            yield entry | _record_to_columns(
                warc.parse_record(data[start : start + entry["length"]])
            )
        except DamagedArchive as error:
            yield entry | {"problem": str(error)}


def _record_to_columns(record: warc.Record) -> dict:
    get_header = record.headers.get
    columns = {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "captured_at": get_header("warc-date"),
        "page_id": get_header(PAGE_ID.lower()),
        "refers_to": get_header("warc-refers-to"),
        "refers_to_page_id": get_header(REFERS_TO_PAGE_ID.lower()),
    }
    if columns["record_type"] != "revisit":
        payload_metadata = {"payload_bytes": len(record.payload)}
        payload_metadata["payload_digest"] = warc.base32_sha1(record.payload)
        return columns | payload_metadata | {"payload": record.payload}
    algorithm, _, digest = get_header("warc-payload-digest", "").partition(":")
    length = record.http_headers.get("content-length", "")
    return columns | {
        "payload_bytes": (
            int(length) if length.isdecimal() and len(length) < 19 else None
        ),
        "payload_digest": digest.upper() if algorithm.lower() == "sha1" else None,
    }
