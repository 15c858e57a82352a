"""Tokenize text and hash words and n-grams."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all
from xxhash import xxh3_64_intdigest

# A token delimited by ASCII whitespace, consistent with Python's ``bytes.split()``.
WORD = r"[^\x20\x09-\x0D]+"

# Odd multipliers that produce two independent hashes of the same words.
PRIMARY_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
SECONDARY_HASH_MULTIPLIER = 0xC2B2AE3D27D4EB4F

# Texts and windows are hashed in batches small enough to stay in the CPU cache across passes.
_BATCH_BYTES = 2**17
_BATCH_WINDOWS = 2**14

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def normalize_text(text: bytes) -> bytes:
    """Lowercase A-Z in UTF-8 text and replace non-alphanumeric ASCII characters with spaces."""
    return text.lower().translate(_PUNCTUATION_TO_SPACE)


def normalize_and_tokenize(text: bytes) -> list[bytes]:
    return normalize_text(text).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def encode_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word codes and offsets, where text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    The codes are hashes, but differ from those of ``hash_words``: they are vectorized to avoid an object per word.
    """
    codes, counts = zip(*map(_encode_batch, _batch_texts(texts)), strict=True)
    return np.concatenate(codes), np.cumsum(np.concatenate([[0], *counts]))


def hash_windows(
    hashes: np.ndarray,
    offsets: Sequence[int],
    multiplier: int = PRIMARY_HASH_MULTIPLIER,
) -> np.ndarray:
    """Hash each complete sliding window by combining the word hashes at the ascending ``offsets`` from its start."""
    window_hashes = np.zeros(max(len(hashes) - offsets[-1], 0), np.uint64)
    for start in range(0, len(window_hashes), _BATCH_WINDOWS):
        batch = window_hashes[start : start + _BATCH_WINDOWS]
        for offset in offsets:
            batch += hashes[start + offset : start + offset + len(batch)]
            batch *= np.uint64(multiplier)
            batch ^= batch >> 32
    return window_hashes


def _batch_texts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Batch texts by size without splitting them. Always yields a final batch, which may be empty."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _encode_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes and the word count per text. Words of up to 16 bytes are read as two 64-bit integers."""
    joined = b" ".join([b"", *texts, b" " * 16])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts

    # XOR maps the space byte, which no word contains, to zero, so zero padding cannot cause collisions.
    uint64_view = np.ndarray(len(data) - 7, "<u8", data ^ 0x20, strides=1)
    head, tail = (
        uint64_view[starts + offset]
        & _LOW_BYTE_MASKS.take(lengths - offset, mode="clip")
        for offset in (0, 8)
    )
    codes = _mix_bits(_mix_bits(head) + tail)
    is_long = lengths > 16
    codes[is_long] = hash_words(
        [
            joined[start:end]
            for start, end in zip(starts[is_long], ends[is_long], strict=True)
        ]
    )

    text_offsets = starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return codes, np.diff(text_offsets)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix, so that every input bit affects all output bits."""
    for multiplier in (PRIMARY_HASH_MULTIPLIER, SECONDARY_HASH_MULTIPLIER):
        values = (values ^ values >> 32) * np.uint64(multiplier)
    return values ^ values >> 32
