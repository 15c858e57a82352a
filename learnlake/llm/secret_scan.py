"""Detect and redact credentials, including those nested in URL, Unicode or base64 encoding or in compressed data.

Each document is processed within its input partition, so there is no shuffle.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from xxhash import xxh3_128_digest

from learnlake.llm.clues import (
    Prefilter,
    make_keyword_prefilter,
    make_char_run_prefilter,
)
from learnlake.llm.decoding import DecodedLayer, decode_layer, make_root_layer
from learnlake.llm.documents import make_document_udf, text_bytes

REDACTED = "[REDACTED]"

# Limit on total decoded bytes per document: a fixed budget plus a multiple of the document's size. An encoded span
# that exceeds it, such as a decompression bomb, cannot be verified as safe and is reported as an UNCLEARED secret.
_DECODE_BUDGET_BYTES = 16 * 2**20
_DECODE_BUDGET_MULTIPLIER = 64
UNCLEARED = "uncleared"


class Detector(NamedTuple):
    """Detects one kind of secret. The secret value is the last capture group, or the whole match if there is none.

    ``clue`` is a prefilter that skips the regex for most texts. It must be true for every text the pattern matches.
    """

    kind: str
    pattern: re.Pattern
    min_length: int
    clue: Prefilter | None = None


DETECTORS = (
    Detector(
        "assign",
        re.compile(
            rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        12,
        make_keyword_prefilter(b"passw", b"secret", b"token", b"apikey", b"api_key"),
    ),
    Detector("access", re.compile(rb"AKIA[A-Z0-9]+"), 18),
    Detector(
        "hex",
        re.compile(rb"[0-9a-f]{16,}"),
        16,
        make_char_run_prefilter("0123456789abcdef", 16),
    ),
)


class Secret(NamedTuple):
    """A match spanning ``[start, end)``, whose sensitive value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    encodings: tuple[str, ...]


_SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, encodings: array<string>>>"


def find_secrets(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each input row, with secrets sorted by start, then by detector order.

    Each secret has the fields of ``Secret``. Offsets are in code points of the original text, and ``encodings`` is
    empty for a plaintext secret. Null or empty text has no secrets. Ids are passed through; other columns are ignored.
    """
    scan_udf = make_document_udf(
        lambda text: _to_code_point_offsets(scan_text(text, detectors), text),
        _SECRETS_SCHEMA,
    )
    return documents.select("doc_id", scan_udf(text_bytes()).alias("secrets"))


def redact_secrets(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace each secret value, or the encoded span that contains it, with ``REDACTED``. All rows are retained.

    Overlapping secrets share one placeholder. Texts without secrets, null texts and all other columns are unchanged.
    """
    redact_udf = make_document_udf(
        lambda text: _redact_text(text, scan_text(text, detectors)), "binary"
    )
    return documents.withColumn(
        "text", coalesce(redact_udf(text_bytes()).cast("string"), "text")
    )


def scan_text(text: bytes, detectors: Sequence[Detector] = DETECTORS) -> list[Secret]:
    """Scan a text and its nested decoded layers until no new layer is found. Offsets are in bytes."""
    secrets: dict[tuple, Secret] = {}
    seen = set()
    remaining_budget = _DECODE_BUDGET_BYTES + _DECODE_BUDGET_MULTIPLIER * len(text)
    worklist = deque([make_root_layer(text)])
    while worklist:
        layer = worklist.popleft()
        for secret in _scan_layer(layer, detectors):
            secrets.setdefault(secret[:3], secret)
        for child in decode_layer(layer, remaining_budget + 1):
            # Deduplicate by content and source span: a stream may contain itself, or decodings may apply in either order.
            layer_key = (
                xxh3_128_digest(child.data),
                child.origin(0, len(child.data)) if child.data else None,
            )
            if layer_key in seen:
                continue
            seen.add(layer_key)
            if len(child.data) > remaining_budget:
                secrets[UNCLEARED, *child.extent] = Secret(
                    UNCLEARED, *child.extent, child.extent[0], child.encodings
                )
            else:
                remaining_budget -= len(child.data)
                worklist.append(child)
    kind_order = [*(detector.kind for detector in detectors), UNCLEARED]
    return sorted(
        secrets.values(),
        key=lambda secret: (secret.start, kind_order.index(secret.kind), secret.end),
    )


def _scan_layer(layer: DecodedLayer, detectors: Sequence[Detector]) -> Iterator[Secret]:
    for kind, pattern, min_length, prefilter in detectors:
        if prefilter and not prefilter(layer.data):
            continue
        for match in pattern.finditer(layer.data):
            if len(match[pattern.groups]) >= min_length:
                value_start, _ = layer.origin(*match.span(pattern.groups))
                yield Secret(
                    kind, *layer.origin(*match.span()), value_start, layer.encodings
                )


def _to_code_point_offsets(secrets: list[Secret], text: bytes) -> list[Secret]:
    if not secrets:
        return []
    char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        Secret(kind, *char_starts.searchsorted(offsets).tolist(), encodings)
        for kind, *offsets, encodings in secrets
    ]


def _redact_text(text: bytes, secrets: list[Secret]) -> bytes | None:
    """Return the redacted text, or None if there is nothing to redact."""
    segments, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > cursor or not segments:
            segments += [text[cursor:start], REDACTED.encode()]
        cursor = max(cursor, end)
    return b"".join([*segments, text[cursor:]]) if segments else None
