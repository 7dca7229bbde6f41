"""Encode WARC 1.1 records (ISO 28500), one per gzip member, and locate them from any offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP = 16 + zlib.MAX_WBITS
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(r"[0-9]{1,18}")
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 16 * 1024
_BUFFER_BYTES = 1024 * 1024

# Deflate stores incompressible data verbatim, so an archive nested in a payload can look like valid
# top-level members. A stored block never exceeds this size, however, so the next block's header
# interrupts any run of these false positives.
_STORED_BLOCK_BYTES = 65_535


class GzipMember(NamedTuple):
    """The byte range ``start`` to ``end``: a record, or corrupt data if ``fields`` is ``None``.

    Field names are lowercase.
    """

    start: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting fields whose value is ``None``."""
    all_fields = {**fields, "Content-Length": len(block)}
    lines = (
        f"\r\n{name}: {value}"
        for name, value in all_fields.items()
        if value is not None
    )
    header = f"WARC/1.1{''.join(lines)}".encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def _parse_warc_fields(header: bytes) -> dict[str, str] | None:
    fields, _ = split_message(header)
    is_complete = _VERSION.match(header) and _MANDATORY_FIELDS <= fields.keys()
    return (
        fields if is_complete and _LENGTH.fullmatch(fields["content-length"]) else None
    )


class ArchiveReader:
    """Reads any byte range of an open WARC file independently of the others."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield each record that starts in the range, in full, plus any corrupt bytes after it.

        Reading ranges that partition the file gives the same result as one sequential scan.
        """
        in_range = start == 0
        for member in self._walk(self._foothold(start, end)):
            if member.fields is not None:
                if member.start >= end:
                    return
                in_range = member.start >= start
            if in_range:
                yield member

    def _foothold(self, start: int, end: int) -> int:
        """Find a verified record boundary at or before the first record in the range.

        This is usually the start of that record. If the run of consecutive records is too short to
        rule out a nested archive, the search is retried from an earlier offset.
        """
        lookback_bytes = _STORED_BLOCK_BYTES
        while start > 0:
            candidate = self._first_record(start, end)
            if candidate is None:
                return self._size
            member = candidate
            while member and member.end <= candidate.start + _STORED_BLOCK_BYTES:
                if member.end == self._size:
                    break
                member = self._record_at(member.end)
            if member:
                return candidate.start
            start = start - lookback_bytes
            lookback_bytes = 2 * lookback_bytes
        return 0

    def _walk(self, offset: int) -> Iterator[GzipMember]:
        while offset < self._size:
            record = self._first_record(offset, self._size)
            record_start = record.start if record else self._size
            if record_start > offset:
                yield GzipMember(offset, record_start)
            if record is None:
                return
            yield record
            offset = record.end

    def _first_record(self, offset: int, end: int) -> GzipMember | None:
        """Scan for gzip magic bytes and return the first valid record starting before ``end``."""
        while offset < min(end, self._size):
            chunk = self._read(offset)
            magic_pos = chunk.find(GZIP_MAGIC)
            if magic_pos < 0:
                offset += max(len(chunk) - len(GZIP_MAGIC), 0) + 1
            elif offset + magic_pos < end and (
                record := self._record_at(offset + magic_pos)
            ):
                return record
            else:
                offset += magic_pos + 1
        return None

    def _record_at(self, start: int) -> GzipMember | None:
        """Parse the record at ``start``, or return ``None`` if it is invalid.

        Validates the gzip header, WARC header, length and checksum. Invalid candidates are rejected
        as early as possible, so at most one record is decompressed.
        """
        decompressor = zlib.decompressobj(_GZIP)
        content = bytearray()
        offset = start
        fields = None
        block_start = 0
        max_length = _MAX_HEADER_BYTES
        while not decompressor.eof:
            chunk = self._read(offset)
            offset += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if fields is None and _BLANK_LINE in content:
                block_start = content.index(_BLANK_LINE) + len(_BLANK_LINE)
                if (fields := _parse_warc_fields(bytes(content[:block_start]))) is None:
                    return None
                max_length = (
                    block_start + int(fields["content-length"]) + len(_BLANK_LINE)
                )
            if not chunk or len(content) > max_length:
                return None
        if fields is None or content[max_length - len(_BLANK_LINE) :] != _BLANK_LINE:
            return None
        block = bytes(memoryview(content)[block_start : -len(_BLANK_LINE)])
        return GzipMember(start, offset - len(decompressor.unused_data), fields, block)

    def _read(self, offset: int) -> bytes:
        """Read a chunk at ``offset`` through a large read-ahead buffer. The chunk is empty at EOF."""
        chunk_end = min(offset + _READ_BYTES, self._size)
        if offset < self._buffer_start or chunk_end > self._buffer_start + len(
            self._buffer
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(_BUFFER_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : chunk_end - self._buffer_start
        ]
