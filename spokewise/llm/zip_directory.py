"""Locate the members of a ZIP or ZIP64 file from its central directory, using only range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 1 << 20

# Signature and struct format of each ZIP record's fixed fields; "x" skips unused fields.
_END = b"PK\x05\x06", "<HH2xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_END = b"PK\x06\x06", "<12xII8xQQQ"
_ENTRY = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
_MAX_COMMENT = 0xFFFF
_SEE_ZIP64, _ZIP64_TAG = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class DamagedArchive(ValueError):
    """The archive data is malformed. Retrying the read will not help."""


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int


def read_exactly(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read a byte range, raising ``DamagedArchive`` if it is out of bounds."""
    if offset < 0 or length < 0 or offset + length > file.size():
        raise DamagedArchive("a range lies outside the file")
    return file.read_at(length, offset)


def members(file: pa.NativeFile) -> list[Member]:
    """List the archive's members, reading only the file's tail and its central directory."""
    count, size, offset = _locate_directory(file)
    directory = read_exactly(file, offset, size)
    pos = 0
    entries = []
    for _ in range(count):
        flags, method, crc32, stored_size, size, *lengths, header_offset = (
            _unpack_fields(_ENTRY, directory, pos)
        )
        name_offset = pos + _record_size(_ENTRY)
        extra_offset = name_offset + lengths[0]
        pos = name_offset + sum(lengths)
        if flags & _ENCRYPTED:
            raise DamagedArchive("a member is encrypted")
        encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
        name = directory[name_offset:extra_offset].decode(encoding, "replace")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        entries.append(
            Member(
                name,
                method,
                crc32,
                *_apply_zip64_extra([size, stored_size, header_offset], extra),
            )
        )
    return entries


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the byte offset of a member's data.

    This requires reading the local header, whose extra fields may differ from the directory's.
    """
    header = read_exactly(file, member.header_offset, _record_size(_LOCAL_HEADER))
    return (
        member.header_offset + len(header) + sum(_unpack_fields(_LOCAL_HEADER, header))
    )


def iter_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member. A .gz member is also gunzipped."""
    chunks = _iter_member_content(file, member)
    remainder = b""
    for chunk in (
        _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
        if member.name.endswith(".gz")
        else chunks
    ):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
        if len(remainder) > READ_BYTES:
            raise DamagedArchive(f"{member.name} is not made of lines")
    yield remainder


def _iter_member_content(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    if member.method not in (STORED, DEFLATED):
        raise DamagedArchive(f"{member.name} has compression method {member.method}")
    start, crc32 = data_offset(file, member), 0
    chunks = (
        read_exactly(
            file, start + bytes_read, min(READ_BYTES, member.stored_size - bytes_read)
        )
        for bytes_read in range(0, member.stored_size, READ_BYTES)
    )
    for chunk in (
        chunks
        if member.method == STORED
        else _decompress_chunks(chunks, -zlib.MAX_WBITS)
    ):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise DamagedArchive(f"{member.name} fails its checksum")


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    try:
        for chunk in chunks:
            while (
                decompressed := decompressor.decompress(chunk, READ_BYTES)
            ) or decompressor.eof:
                yield decompressed
                chunk = decompressor.unconsumed_tail
                if decompressor.eof:
                    chunk, decompressor = decompressor.unused_data, zlib.decompressobj(
                        window_bits
                    )
    except zlib.error as error:
        raise DamagedArchive("a member cannot be inflated") from error


def _locate_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    length = min(
        file.size(), _record_size(_ZIP64_LOCATOR) + _record_size(_END) + _MAX_COMMENT
    )
    tail = read_exactly(file, file.size() - length, length)
    search_end = length - struct.calcsize(_END[1])
    # The signature may also occur in the comment, so only accept a record whose comment ends at EOF.
    while (pos := tail.rfind(_END[0], 0, max(search_end, 0))) >= 0:
        disk, first_disk, *directory_info, comment_length = _unpack_fields(
            _END, tail, pos
        )
        if pos + _record_size(_END) + comment_length == length:
            break
        search_end = pos
    else:
        raise DamagedArchive("no end of central directory")
    locator_offset = pos - _record_size(_ZIP64_LOCATOR)
    if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        (end_record_offset,) = _unpack_fields(_ZIP64_LOCATOR, tail, locator_offset)
        end_record = read_exactly(file, end_record_offset, _record_size(_ZIP64_END))
        disk, first_disk, *directory_info = _unpack_fields(_ZIP64_END, end_record)
    if disk or first_disk:
        raise DamagedArchive("the archive spans several disks")
    return directory_info


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace each saturated 32-bit value with the next value from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if tag == _ZIP64_TAG:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if values.count(_SEE_ZIP64) > len(zip64_values):
        raise DamagedArchive("a ZIP64 field is missing")
    return [zip64_values.pop(0) if value == _SEE_ZIP64 else value for value in values]


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return len(record_spec[0]) + struct.calcsize(record_spec[1])


def _unpack_fields(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_spec
    ):
        raise DamagedArchive("a directory record is missing or cut off")
    return struct.unpack_from(layout, data, offset + len(signature))
