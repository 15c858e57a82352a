"""Cheap prefilters that reject a text before a more expensive regex scan."""

from collections.abc import Callable

Prefilter = Callable[[bytes], bool]


def make_keyword_prefilter(*keywords: bytes) -> Prefilter:
    """Build a prefilter that matches text containing any of the lowercase ``keywords``, ignoring ASCII case."""

    def contains_keyword(text: bytes) -> bool:
        lowered = text.lower()
        return any(keyword in lowered for keyword in keywords)

    return contains_keyword


def make_char_run_prefilter(alphabet: str, length: int) -> Prefilter:
    """Build a prefilter that matches text with ``length`` consecutive characters from the ASCII ``alphabet``."""
    membership_table = bytes(chr(byte) in alphabet for byte in range(256))
    run = bytes([True] * length)
    return lambda text: run in text.translate(membership_table)
