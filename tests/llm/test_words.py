import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from learnlake.llm.words import hash_windows, encode_words
from tests.llm.corpora import generate_prose

BYTE_FRAGMENTS = [
    b" ",
    b"\t",
    b"\n",
    b"\x0b",
    b"\x0c",
    b"\r",
    b"\x00",
    b"\x08",
    b"\x0e",
    b"\x85",
    b"\xa0",
    b"a",
    b"abcdefg",
]


def assert_one_code_per_word(texts):
    codes, bounds = encode_words(texts)
    words = [word for text in texts for word in text.split()]
    assert (bounds[0], bounds.dtype, codes.dtype) == (0, np.int64, np.uint64)
    assert np.diff(bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, codes.tolist(), strict=True)))
        == len(set(words))
        == len(set(codes.tolist()))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join)))
@example([])
@example([b"", b" \n", b""])
def test_words_map_one_to_one_to_codes(texts):
    assert_one_code_per_word(texts)


def test_code_depends_on_every_byte_and_word_length():
    words = [
        bytes(prefix_len) + marker + bytes(suffix_len)
        for prefix_len in range(20)
        for suffix_len in range(20)
        for marker in (b"", b"x")
    ]
    assert_one_code_per_word([b" ".join(words), *words])


def test_codes_are_consistent_across_batches():
    assert_one_code_per_word(
        [
            generate_prose(seed % 3, length).encode()
            for seed, length in enumerate([9, 40_000, 1] * 3)
        ]
    )


@pytest.mark.parametrize("offsets", [range(20), [0, 1, 3, 7]])
def test_window_hash_is_position_independent(offsets):
    pattern = np.random.default_rng(0).integers(2**64, size=101, dtype=np.uint64)
    hashes = hash_windows(np.tile(pattern, 500), offsets)
    assert len(hashes) == 101 * 500 - offsets[-1]
    assert len(set(hashes.tolist())) == 101
    assert (hashes[101:] == hashes[:-101]).all()
    assert not len(hash_windows(pattern[: offsets[-1]], offsets))
