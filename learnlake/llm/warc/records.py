"""Parse and encode WARC records, uncompressed or gzipped."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from http.client import responses
from typing import BinaryIO
from urllib.parse import quote

# A gzip header whose "sl" extra field stores the member's compressed and uncompressed sizes, so readers can skip it.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_MAGIC = (b"\x1f\x8b\x08\x04", b"\x0c\x00sl\x08\x00")
_GZIP_TRAILER = "<II"
_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_TRAILER_BYTES = struct.calcsize(_GZIP_TRAILER)

_MAX_LINE_BYTES = 2**24
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME = re.compile(r"[!-9;-~]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r?\n")


class Record:
    """A WARC record with a parsed header. Its block is read lazily and is unavailable once the next record is read."""

    def __init__(self, stream: BinaryIO) -> None:
        self.fields = _read_fields(stream)
        if not self.fields.get("content-length", "").isdecimal():
            raise ValueError("a WARC record has no valid Content-Length")
        self._stream = stream
        self.unread = int(self.fields["content-length"])

    def read_http_head(self) -> tuple[int | None, dict[str, str] | None]:
        """Read the HTTP status code (responses only) and headers. Return ``(None, None)`` for a non-HTTP block."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, None
        status_match = re.match(rb"HTTP/\S+ +(\d{3})\b", self.readline(_MAX_LINE_BYTES))
        return status_match and int(status_match[1]), _read_fields(self)

    def read_payload(self, http_fields: dict[str, str] | None) -> bytes:
        """Read the body after the HTTP headers, decoding any chunked transfer encoding."""
        body = self._stream.read(self.unread)
        self.unread -= len(body)
        is_chunked = (
            "chunked" in (http_fields or {}).get("transfer-encoding", "").lower()
        )
        return _decode_chunked_body(body) if is_chunked else body

    def readline(self, limit: int) -> bytes:
        line = self._stream.readline(min(limit, self.unread))
        self.unread -= len(line)
        return line


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of a seekable file, raising an error if it is corrupt or truncated.

    Unread blocks are skipped without decompression if the file is uncompressed or its gzip members declare their
    size. In other gzip files they must be decompressed, but are not held in memory.
    """
    while member := _read_sized_member(file):
        stream = io.BufferedReader(_GzipMemberReader(member), buffer_size=512)
        if _advance_to_next_record(stream):
            yield Record(stream)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if file.peek(1).startswith(b"\x1f")
        else file
    )
    while _advance_to_next_record(stream):
        yield (record := Record(stream))
        stream.seek(record.unread, io.SEEK_CUR)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError("a WARC record does not end where its Content-Length says")


def encode_record(
    fields: Iterable[tuple[str, str | None]], block: bytes, level: int
) -> bytes:
    """Encode a record as a gzip member at compression ``level``, or uncompressed for 0. Null ``fields`` are omitted."""
    record = (
        _encode_header("WARC/1.1", [*fields, ("Content-Length", str(len(block)))])
        + block
        + b"\r\n\r\n"
    )
    if not level:
        return record
    deflated = zlib.compress(record, level, wbits=-15)
    header = struct.pack(
        _SIZED_HEADER,
        *_SIZED_HEADER_MAGIC,
        _HEADER_BYTES + len(deflated) + _TRAILER_BYTES,
        len(record),
    )
    return (
        header + deflated + struct.pack(_GZIP_TRAILER, zlib.crc32(record), len(record))
    )


def encode_http_response_header(
    status: int, fields: Iterable[tuple[str, str | None]]
) -> bytes:
    """Encode the status line and headers, dropping Transfer-Encoding because the payload is written unencoded."""
    headers = (
        (name, value) for name, value in fields if name.lower() != "transfer-encoding"
    )
    return _encode_header(f"HTTP/1.1 {status} {responses.get(status, '')}", headers)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, member: bytes) -> None:
        self._rest = member
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflater.decompress(self._rest, len(buffer))
        self._rest = self._inflater.unconsumed_tail
        buffer[: len(data)] = data
        return len(data)


def _read_sized_member(file: BinaryIO) -> bytes | None:
    """Read the next gzip member if it declares a size that matches its trailer. Otherwise rewind and return None."""
    member = file.read(_HEADER_BYTES)
    if len(member) == _HEADER_BYTES:
        *magic, length, content_length = struct.unpack(_SIZED_HEADER, member)
        if tuple(magic) == _SIZED_HEADER_MAGIC and length > len(member):
            member += file.read(length - len(member))
            if (
                len(member) == length
                and struct.unpack(_GZIP_TRAILER, member[-_TRAILER_BYTES:])[1]
                == content_length
            ):
                return member
    file.seek(-len(member), io.SEEK_CUR)
    return None


def _advance_to_next_record(stream: BinaryIO) -> bool:
    """Read up to and including the next WARC version line. Return False at the end of the stream."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record but found {line[:40]!r}")
    return bool(line)


def _read_fields(stream: BinaryIO | Record) -> dict[str, str]:
    """Parse header fields up to the next empty line, keyed by lowercase name. Repeated fields are comma-joined."""
    fields: dict[str, str] = {}
    name = None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _encode_header(start_line: str, fields: Iterable[tuple[str, str | None]]) -> bytes:
    """Encode a header block, percent-encoding control characters in values to prevent header injection."""
    lines = [start_line]
    for name, value in fields:
        if not _FIELD_NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot be the name of a field")
        if value is not None:
            lines.append(
                f"{name}: {_CONTROL_CHARACTER.sub(lambda match: quote(match[0]), value)}"
            )
    return "\r\n".join([*lines, "", ""]).encode()


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if the framing is invalid.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = min(size_match.end() + size + len(b"\r\n"), len(body))
    return body
