"""Decoding of the encoded spans in a text, tracking the source offsets of each decoded byte."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np

from learnlake.llm.clues import make_char_run_prefilter

# A run of text, including whitespace and line breaks. Only compressed streams can span the other control bytes.
_TEXT_BLOCK = re.compile(rb"[^\x00-\x08\x0e-\x1f]+")
_PERCENT_ESCAPE = re.compile(rb"%[0-9A-Fa-f]{2}")

# Backslash escapes, %u escapes, HTML entities, and UTF-8 encoded full-width ASCII forms and invisible characters.
_UNICODE_ESCAPE = re.compile(
    rb"""\\(?:u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,5}\}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|["'/\\])"""
    rb"|%u[0-9A-Fa-f]{4}"
    rb"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon|plus|sol|percnt);"
    rb"|\xef(?:\xbc[\x81-\xbf]|\xbd[\x80-\x9e]|\xbb\xbf)|\xe2(?:\x80[\x8b-\x8d]|\x81\xa0)|\xc2[\xa0\xad]"
)

# Encoding 16 bytes takes at least 22 characters. A match continues past a line break only after a full-length line.
_BASE64 = re.compile(
    rb"[A-Za-z0-9+/_-]{22,}(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*={0,2}"
)
_BASE64_PREFILTER = make_char_run_prefilter(f"{ascii_letters}{digits}+/_-", 22)
_URLSAFE_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")

# Magic bytes of compressed streams. The zlib header is so short that it is only matched at the start of a line or
# after a tab. The empty groups identify the format; they come last so the search can skip to a header's first byte.
_COMPRESSION_MAGIC = re.compile(
    rb"\x1f\x8b\x08(?P<gzip>)|\x78(?<![^\x09-\x0d]\x78)[\x01\x5e\x9c\xda](?P<zlib>)"
    rb"|BZh[1-9]1AY(?P<bzip2>)|\xfd7zXZ\x00(?P<xz>)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(wbits=31),
    "zlib": lambda: zlib.decompressobj(),
    "bzip2": lambda: bz2.BZ2Decompressor(),
    "xz": lambda: lzma.LZMADecompressor(memlimit=2**27),
}
_DECOMPRESSION_ERRORS = (OSError, zlib.error, lzma.LZMAError)

# Enough bytes to reject most false-positive magic byte matches, stopping before any byte that could start an escape.
_UNESCAPED_PREFIX = re.compile(rb"[^%&\\\xc2\xe2\xef]{0,64}")

# Escapes nested deeper than this are treated as deliberate, and assumed to hide a stream without further checks.
_MAX_SPURIOUS_ESCAPE_DEPTH = 8


class DecodedLayer(NamedTuple):
    """Bytes of a document after zero or more decoding steps.

    Attributes:
        starts, ends: For each decoded byte, its source byte range in the original document.
        encodings: The encodings decoded to produce this layer, outermost first.
        extent: The byte range of the original document covered by the last decoding step.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...]
    extent: tuple[int, int]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a byte range in this layer to its range in the original document."""
        return int(self.starts[start]), int(self.ends[end - 1])


def make_root_layer(text: bytes) -> DecodedLayer:
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    return DecodedLayer(text, offsets[:-1], offsets[1:], (), (0, len(text)))


def decode_layer(layer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    """Yield each layer produced by decoding ``layer`` one more step. Each stream decompresses to at most ``max_bytes``."""
    yield from _unescape_layer(layer, "url", _PERCENT_ESCAPE, _decode_percent_escape)
    yield from _unescape_layer(
        layer, "unicode", _UNICODE_ESCAPE, _decode_character_escape
    )
    for match in _BASE64.finditer(layer.data) if _BASE64_PREFILTER(layer.data) else ():
        encoded = match[0].translate(_URLSAFE_TO_STANDARD_BASE64, b"\r\n=")
        # Try every alignment: the match may start with characters outside the payload, such as a URL path.
        for offset in range(4):
            aligned = encoded[offset:]
            decodable = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            yield _make_child_layer(
                layer, "base64", match.span(), binascii.a2b_base64(decodable + b"==")
            )
    if layer.encodings:
        yield from _decompress_layer(layer, max_bytes)


def _unescape_layer(
    layer: DecodedLayer,
    encoding: str,
    pattern: re.Pattern,
    decode: Callable[[bytes], bytes],
) -> Iterator[DecodedLayer]:
    """Yield layers with escape sequences decoded inline, since a secret may be only partly escaped.

    Binary data contains many spurious escapes. Unless it may contain a compressed stream, only its text blocks with
    escapes can reveal new content, so the rest is not copied. A decoded value is never longer than its escape.
    """
    if not pattern.search(layer.data):
        return
    if _TEXT_BLOCK.fullmatch(layer.data) or _may_contain_compressed_stream(layer.data):
        spans = [(0, len(layer.data))]
    else:
        spans = (
            block.span()
            for block in _TEXT_BLOCK.finditer(layer.data)
            if pattern.search(block[0])
        )
    for span_start, span_end in spans:
        escaped = layer.data[span_start:span_end]
        data = bytearray(escaped)
        keep_mask = np.ones(len(escaped), bool)
        starts, ends = (
            offsets[span_start:span_end].copy()
            for offsets in (layer.starts, layer.ends)
        )
        for escape in pattern.finditer(escaped):
            (start, end), value = escape.span(), decode(escape[0])
            data[start : start + len(value)] = value
            keep_mask[start + len(value) : end] = False
            starts[start:end], ends[start:end] = starts[start], ends[end - 1]
        decoded = np.frombuffer(data, np.uint8)[keep_mask].tobytes()
        yield DecodedLayer(
            decoded,
            starts[keep_mask],
            ends[keep_mask],
            (*layer.encodings, encoding),
            layer.origin(span_start, span_end),
        )


def _may_contain_compressed_stream(data: bytes) -> bool:
    """Return whether the data may contain a compressed stream, either as is or after unescaping."""
    for _ in range(_MAX_SPURIOUS_ESCAPE_DEPTH):
        unquoted = _PERCENT_ESCAPE.sub(
            lambda escape: _decode_percent_escape(escape[0]), data
        )
        if _has_compression_header(data) or _has_compression_header(unquoted):
            return True
        unescaped = _UNICODE_ESCAPE.sub(
            lambda escape: _decode_character_escape(escape[0]), unquoted
        )
        if unescaped == data:
            return False
        data = unescaped
    return True


def _has_compression_header(data: bytes) -> bool:
    """Return whether any magic byte match starts a prefix that decompresses cleanly up to the next possible escape."""
    for match in _COMPRESSION_MAGIC.finditer(data):
        prefix = data[match.start() : _UNESCAPED_PREFIX.match(data, match.end()).end()]
        with suppress(*_DECOMPRESSION_ERRORS):
            _DECOMPRESSORS[match.lastgroup]().decompress(prefix, 2**16)
            return True
    return False


def _decode_percent_escape(escape: bytes) -> bytes:
    return binascii.unhexlify(escape[1:])


def _decode_character_escape(escape: bytes) -> bytes:
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if escape.startswith(b"\\x"):
        return binascii.unhexlify(escape[2:])
    if escape.startswith((b"\\u", b"\\U", b"%u")):
        return chr(int(escape[2:].strip(b"{}"), 16)).encode(errors="replace")
    if escape.startswith(b"\\"):
        return escape[1:]
    character = escape.decode()
    return (
        b""
        if unicodedata.category(character) == "Cf"
        else unicodedata.normalize("NFKC", character).encode()
    )


def _decompress_layer(layer: DecodedLayer, max_bytes: int) -> Iterator[DecodedLayer]:
    for match in _COMPRESSION_MAGIC.finditer(layer.data):
        decompressor = _DECOMPRESSORS[match.lastgroup]()
        try:
            data = decompressor.decompress(
                memoryview(layer.data)[match.start() :], max_bytes
            )
        except _DECOMPRESSION_ERRORS:
            continue
        yield _make_child_layer(
            layer,
            match.lastgroup,
            (match.start(), len(layer.data) - len(decompressor.unused_data)),
            data,
        )


def _make_child_layer(
    layer: DecodedLayer, encoding: str, span: tuple[int, int], data: bytes
) -> DecodedLayer:
    """Build a layer in which every byte maps to the entire encoded span, because partial redaction is unsafe."""
    extent = layer.origin(*span)
    starts, ends = (np.broadcast_to(np.int32(offset), len(data)) for offset in extent)
    return DecodedLayer(data, starts, ends, (*layer.encodings, encoding), extent)
