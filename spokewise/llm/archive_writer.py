"""Write web pages to WACZ files: ZIP files containing a WARC, its index and package metadata."""

import hashlib
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)

from spokewise.llm import warc
from spokewise.llm.arrays import iter_chunks
from spokewise.llm.documents import workspace
from spokewise.llm.files import MANIFEST, create_file, prepare_output_folder
from spokewise.operators.joins import left_join
from spokewise.storage.scratch import materialize

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
WARC_NAME = "data.warc.gz"

_URL = re.compile(r"\w+://(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)")


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    records_per_archive: int = 100_000,
) -> None:
    """Write one WARC record per row of ``pages_df`` (page_id, url, html), with html as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records that refer to it. An archive's
    index is sorted in memory, so a task rolls over to a new archive after ``records_per_archive``.

    Null html is treated as empty, and long html is never truncated. A null url is written as
    ``about:blank``. Null ids sort first, and rows that tie for the largest id are all responses.
    Extra columns are ignored, and empty input produces no archives. An output folder that is
    already in use is rejected.
    """
    folder = prepare_output_folder(pages_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
        )
        for first in rows:
            archive_rows = (
                row for _, row in zip(range(records_per_archive), chain([first], rows))
            )
            name, stream = create_file(folder, ".wacz")
            with stream:
                n_records = _write_archive(stream, archive_rows, captured_at)
            yield pa.record_batch({"file": [name], "n_records": [n_records]})

    url = coalesce(nullif(make_valid_utf8("url"), lit("")), lit("about:blank"))
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        url.alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    by_content = hashed_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    original = when(count("*") > 1, F.max(struct("page_id", "url"))).alias("original")
    with workspace(pages_df.sparkSession):
        originals_df = materialize(by_content.agg(original).dropna())
        joined_df = left_join(
            hashed_df, originals_df, ["content"], hot_keys_in=hashed_df
        ).drop("content")
        manifest_df = joined_df.mapInArrow(
            write_partition, "file string, n_records long"
        )
        manifest_df.write.parquet(f"{folder}/{MANIFEST}")


def _write_archive(
    stream: pa.NativeFile, pages: Iterable[dict], captured_at: str
) -> int:
    index_lines = []
    page_lines = []
    timestamp = re.sub(r"\D", "", captured_at)

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = _escape_url(page["url"])
            digest = f"sha1:{warc.base32_sha1(page['payload'])}"
            record, mime = _build_record(page, url, digest, captured_at)
            entry = {"url": url, "mime": mime, "status": "200", "digest": digest}
            entry |= {"offset": offset, "length": len(record), "filename": WARC_NAME}
            index_lines.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            page_lines.append(_json_line({"url": url, "ts": captured_at}))
            offset += len(record)
            yield record

    pages_header = _json_line(
        {"format": "json-pages-1.0", "id": "pages", "title": "All pages"}
    )
    with zipfile.ZipFile(stream, "w") as archive:
        resources = [
            _add_member(archive, f"archive/{WARC_NAME}", iter_records()),
            _add_member(archive, "indexes/index.cdxj", sorted(index_lines)),
            _add_member(archive, "pages/pages.jsonl", [pages_header, *page_lines]),
        ]
        package = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(archive, "datapackage.json", [_json_line(package)])
    return len(index_lines)


def _add_member(archive: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member, uncompressed to allow range reads, and return its resource metadata."""
    info = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    with archive.open(info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    checksum = f"sha256:{digest.hexdigest()}"
    return {"name": name, "path": path, "hash": checksum, "bytes": info.file_size}


def _build_record(
    page: dict, url: str, digest: str, captured_at: str
) -> tuple[bytes, str]:
    """Return a page's serialized WARC record and the MIME type for its index entry."""
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original is None or original["page_id"] == page["page_id"]:
        return warc.serialize_record(headers, http_headers + payload), "text/html"
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": captured_at,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return warc.serialize_record(headers, http_headers), "warc/revisit"


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL cannot break a header."""
    return quote(url, safe=string.punctuation)


def _surt_key(url: str) -> str:
    """Return the URL's SURT key. Reversing the host keeps a site's URLs adjacent in the index."""
    if not (url_match := _URL.match(url.lower())):
        return url.lower()
    host, port, path = url_match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path}"


def _json_line(value: dict) -> bytes:
    return json.dumps(value).encode() + b"\n"
