"""Tests for web archive I/O. All pages and records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spokewise.llm import queries, queries_sql, zip_directory
from spokewise.llm.archive_reader import list_archives, read_indexes, read_records
from spokewise.llm.archive_writer import write_archives
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, LONG_TEXT, assert_agrees_with_sql
from tests.support.compare import assert_rows
from tests.support.frames import make_df

PAGES = [
    (1, "http://example.com/a", "<p>é</p>"),
    (2, "http://example.com/b\r\nWARC-Type: forged", "WARC/1.1\r\n\r\n\r\n\r\n"),
    (3, None, None),
    (4, "", ""),
    (5, "http://example.com/語", "<p>é</p>"),
    (6, "not a url", LONG_TEXT * 3),
]
WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def pages(spark, rows):
    df = make_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "payload", "original"], lit(0))
    )


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def records(spark, archive_dir):
    return read_records(read_indexes(list_archives(spark, str(archive_dir))))


def make_third_party_archive(
    compression=zipfile.ZIP_STORED, offsets=(0, len(WARC_RECORD)), comment=b"a note"
):
    """Simulate a third-party archive with non-gzipped records, a deflated index and a comment."""
    entries = [
        {"filename": "a.warc", "offset": str(offset), "length": len(WARC_RECORD)}
        for offset in offsets
    ]
    index = "".join(f"com,example)/ 2031 {json.dumps(entry)}\n" for entry in entries)
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = comment
        archive.writestr("archive/a.warc", WARC_RECORD * 2, compression)
        archive.writestr(
            "indexes/ïndex.cdx", f"!meta 0 {{}}\n{index}", zipfile.ZIP_DEFLATED
        )
    return buffer.getvalue()


def test_pages_round_trip_as_response_and_revisit_records(spark, data_dirs, tmp_path):
    sample_rows = queries.read_table(spark, data_dirs["sf0.001"], "pages").collect()
    pages_df = pages(
        spark, PAGES + [(10 + n, *sample_rows[n % 40][1:]) for n in range(70)]
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_agrees_with_sql(result_df, queries_sql.REVISITS, pages=pages_df)
    expected = [
        (row["page_id"], digest(row["html"]), None) for row in pages_df.collect()
    ]
    assert_rows(result_df.select("page_id", "payload_digest", "problem"), expected)


def test_archives_are_valid_zip_files_with_complete_payloads(spark, tmp_path):
    pages_df = pages(spark, PAGES).coalesce(1)
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=10, records_per_archive=2)
    payloads = [(str(page_id), (html or "").encode()) for page_id, _, html in PAGES]
    assert_rows(records(spark, tmp_path).select("page_id", "payload"), payloads)
    assert len(paths := list(tmp_path.glob("*.wacz"))) == 3
    for archive in map(zipfile.ZipFile, paths):
        assert (
            gzip.decompress(archive.read("archive/data.warc.gz")).count(b"WARC-Date")
            == 2
        )
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            content = archive.read(resource["path"])
            assert resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"


def test_handles_payload_skew_null_ids_ties_and_empty_input(spark, tmp_path, large):
    rows = [(page_id, "u", "hot") for page_id in [*range(400), 399, None]] + [
        (None, "u", "nameless")
    ] * 2
    write_archives(pages(spark, rows), str(tmp_path / "odd"))
    expected = [
        (page_id, "revisit", "399") for page_id in [*map(str, range(399)), None]
    ]
    expected += [(page_id, "response", None) for page_id in ("399", "399", None, None)]
    result_df = records(spark, tmp_path / "odd")
    assert_rows(
        result_df.select("page_id", "record_type", "refers_to_page_id"), expected
    )
    write_archives(pages(spark, []), str(tmp_path / "empty"))
    assert records(spark, tmp_path / "empty").isEmpty()


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    files = {
        "good.WACZ": make_third_party_archive(
            comment=b"PK\x05\x06 here must not be taken for the end"
        ),
        "misplaced.zip": make_third_party_archive(offsets=(3, 10**6)),
        "deflated.wacz": make_third_party_archive(zipfile.ZIP_DEFLATED, offsets=[0]),
        "unindexed.wacz": make_third_party_archive(offsets=()),
        "cut off.wacz": make_third_party_archive()[:-90],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    error_messages = [
        "not a whole WARC record",
        "the record lies outside its member",
        "the member is compressed, so its ranges cannot be read",
        "the member has no index",
        "no end of central directory",
    ]
    expected = [("resource", b"hello", None)] * 2 + [
        (None, None, message) for message in error_messages
    ]
    assert_rows(
        records(spark, tmp_path).select("record_type", "payload", "problem"), expected
    )


@pytest.mark.parametrize(
    "limit", [zipfile.ZIP64_LIMIT, 100, 0], ids=["ZIP", "mixed", "ZIP64"]
)
def test_central_directory_matches_zipfile(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    data = make_third_party_archive()
    file = pa.BufferReader(data)
    archive = zipfile.ZipFile(io.BytesIO(data))
    assert (b"PK\x06\x06" in data) == (limit <= 100)
    assert zip_directory.members(file) == [
        (
            info.filename,
            info.compress_type,
            info.CRC,
            info.file_size,
            info.compress_size,
            info.header_offset,
        )
        for info in archive.infolist()
    ]
    for member in zip_directory.members(file):
        assert b"\n".join(
            zip_directory.iter_member_lines(file, member)
        ) == archive.read(member.name)


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_reads_multi_block_gzip_index_in_small_chunks(monkeypatch, method):
    monkeypatch.setattr(zip_directory, "READ_BYTES", 23)
    blocks = [b"line %d\n" % n * n for n in range(40)]
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", method) as archive:
        archive.writestr("indexes/index.cdx.gz", b"".join(map(gzip.compress, blocks)))
    file = pa.BufferReader(buffer.getvalue())
    lines = zip_directory.iter_member_lines(file, *zip_directory.members(file))
    assert b"\n".join(lines) == b"".join(blocks)


def test_locates_member_beyond_4_gib_offset(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as stream:
        stream.seek(5 << 30)
        with zipfile.ZipFile(stream, "w") as archive:
            archive.writestr("far.warc", WARC_RECORD)
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        offset = zip_directory.data_offset(file, *zip_directory.members(file))
        assert (
            offset > 1 << 32 and file.read_at(len(WARC_RECORD), offset) == WARC_RECORD
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10_000), st.binary(min_size=1, max_size=4))
def test_corruption_raises_only_damaged_archive_error(offset, corrupt_bytes):
    data = make_third_party_archive()
    offset %= len(data)
    file = pa.BufferReader(
        data[:offset] + corrupt_bytes + data[offset + len(corrupt_bytes) :]
    )
    try:
        for member in zip_directory.members(file):
            list(zip_directory.iter_member_lines(file, member))
    except zip_directory.DamagedArchive as error:
        assert str(error)
