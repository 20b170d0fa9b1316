"""Serialize and parse WARC 1.1 records, compressed individually for random access by offset."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from spokewise.llm.zip_directory import DamagedArchive

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark cannot hold a larger value, and a record that exceeds it is likely a decompression bomb.
MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A record's WARC and HTTP headers, keyed by lower-case name, and its raw payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def base32_sha1(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that web archives use to identify payloads."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=3, mtime=0)


def parse_record(data: bytes) -> Record:
    """Parse the record in ``data``, which is either one gzip member or uncompressed."""
    if data.startswith(_GZIP_MAGIC):
        data = _decompress(data)
    version, headers, body = _split_message(data)
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise DamagedArchive("not a whole WARC record")
    block = body[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, {}, block)
    return Record(headers, *_split_message(block)[1:])


def _decompress(data: bytes) -> bytes:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    try:
        record = decompressor.decompress(data, MAX_RECORD_BYTES)
    except zlib.error as error:
        raise DamagedArchive("a record cannot be inflated") from error
    if not decompressor.eof:
        raise DamagedArchive("a record is cut off or too large")
    return record


def _split_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, unfolded headers and body."""
    head, _, body = data.partition(_BLANK_LINE)
    unfolded = head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    start_line, *lines = unfolded.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.strip().lower(): value.strip() for name, _, value in fields},
        body,
    )
