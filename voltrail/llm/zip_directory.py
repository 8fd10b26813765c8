"""Locate ZIP members using range reads of the central directory, with ZIP64 support."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class CorruptArchiveError(ValueError):
    """Raised when archive data does not match the expected format."""


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise CorruptArchiveError(
                f"a record with the signature {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures and struct formats. Only the fields used here are unpacked.
_END = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_CENTRAL = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL = _RecordLayout(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA = 0x0001
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_READ_BYTES = 1 << 20


class Member(NamedTuple):
    method: int
    size: int
    """Compressed size in bytes."""
    header_offset: int


def read_directory(source: pa.NativeFile) -> dict[str, Member]:
    """Return members keyed by name, reading only the file's tail and central directory."""
    size, offset = _locate_directory(source)
    directory = read_range(source, offset, size)
    pos = 0
    members = {}
    while pos < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL.fields(directory, pos)
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError("encrypted members cannot be read")
        name_start = pos + _CENTRAL.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members[name] = Member(method, compressed_size, header_offset)
        pos = name_start + sum(lengths)
    return members


def data_offset(source: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local and central headers may differ in length."""
    header = read_range(source, member.header_offset, _LOCAL.size)
    return member.header_offset + len(header) + sum(_LOCAL.fields(header))


def read_range(source: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset < 0 or length < 0 or offset + length > source.size():
        raise CorruptArchiveError(f"{length} bytes at {offset} lie outside the file")
    return source.read_at(length, offset)


def read_chunks(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    for offset in range(start, end, _READ_BYTES):
        yield read_range(source, offset, min(_READ_BYTES, end - offset))


def inflate(chunks: Iterable[bytes], gzipped: bool) -> Iterator[bytes]:
    """Decompress raw deflate data or concatenated gzip members in chunks of bounded size."""
    wbits = zlib.MAX_WBITS | 16 if gzipped else -zlib.MAX_WBITS
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = None
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("compressed data ends early")


def _locate_directory(source: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset."""
    locator_size = _ZIP64_LOCATOR.size
    end_size = _END.size
    tail_size = min(source.size(), locator_size + end_size + _MAX_COMMENT)
    tail = read_range(source, source.size() - tail_size, tail_size)
    pos = max(len(tail) - end_size + 4, 0)
    # The signature can also appear in a comment, so require the record's comment to end at EOF.
    while (pos := tail.rfind(_END[0], 0, pos)) >= 0:
        size, offset, comment_length = _END.fields(tail, pos)
        if pos + end_size + comment_length != len(tail):
            continue
        if pos < locator_size or not tail.startswith(
            _ZIP64_LOCATOR[0], pos - locator_size
        ):
            return size, offset
        (end_offset,) = _ZIP64_LOCATOR.fields(tail, pos - locator_size)
        return _ZIP64_END.fields(read_range(source, end_offset, _ZIP64_END.size))
    raise CorruptArchiveError("there is no end of a central directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if (
            header_id == _ZIP64_EXTRA
            and min(length, len(extra) - 4) >= 8 * overflow_count
        ):
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
