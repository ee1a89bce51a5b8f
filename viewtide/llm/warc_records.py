"""Serialize WARC records (ISO 28500) as gzip members, and read the records that start in a byte range of a file."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BUFFER_BYTES = 1 << 20
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member containing exactly one WARC record."""


class WarcRecord(NamedTuple):
    """A record whose gzip member spans the byte range ``[start, stop)``. Header names are lowercase."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def parse_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record or an HTTP message into its header fields and body."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


class WarcReader:
    """A streaming reader for an open ``.warc.gz`` file. Holds one record and one read buffer in memory at a time."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, stop)``. The last one may extend well past ``stop``."""
        offset = (
            next(filter(self._starts_record, self._candidates(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop:
            record = self._record_at(offset)
            yield record
            offset = record.stop
        # The next split's reader would silently skip corruption near its start, so check for it here.
        self._follow_members(offset)

    def _read(self, offset: int) -> bytes:
        chunk_stop = min(offset + _DECOMPRESS_CHUNK_BYTES, self._size)
        if offset < self._buffer_start or chunk_stop > self._buffer_start + len(
            self._buffer
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(
                    min(_READ_BUFFER_BYTES, self._size - offset), offset
                ),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : chunk_stop - self._buffer_start
        ]

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for offset in range(
            start, stop, _DECOMPRESS_CHUNK_BYTES - len(_GZIP_MAGIC) + 1
        ):
            chunk, match_index = self._read(offset), -1
            while (
                0
                <= (match_index := chunk.find(_GZIP_MAGIC, match_index + 1))
                < stop - offset
            ):
                yield offset + match_index

    def _starts_record(self, offset: int) -> bool:
        try:
            self._follow_members(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow_members(self, start: int) -> None:
        """Decode enough consecutive members to rule out an archive nested in a payload.

        A crawled archive can be stored verbatim inside a record, but deflate limits stored blocks to 65,535 bytes.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            offset = self._record_at(offset).stop

    def _record_at(self, start: int) -> WarcRecord:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        try:
            while (
                not decompressor.eof
                and offset < self._size
                and b"WARC/".startswith(content[:5])
            ):
                chunk = self._read(offset)
                content += decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"{self._name} has no gzip member at byte {start}."
            ) from error
        headers, body = parse_headers_and_body(bytes(content))
        length = headers.get("content-length", "")
        is_complete = (
            decompressor.eof
            and content.startswith(b"WARC/")
            and length.isdecimal()
            and int(length) <= len(body)
        )
        if not is_complete or body[int(length) :].strip():
            raise CorruptArchiveError(
                f"The member at byte {start} of {self._name} is not exactly one WARC record."
            )
        return WarcRecord(start, offset, headers, body[: int(length)])
