"""Helpers for word splitting, letter classification and n-gram hashing.

A word is a run of characters other than the six ASCII whitespace characters. ``bytes.split`` and ``bytes.lower`` are
ASCII-only, so on UTF-8 bytes they produce exactly these words and lowercase only A to Z.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

# The same whitespace definition, for use in Spark regular expressions.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

SPACE_BYTE = ord(" ")

# 2**64 divided by the golden ratio. It is odd, so multiplication modulo 2**64 is invertible.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH = np.uint64(32)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective, non-linear mixing function to 64-bit values."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> _HALF_WIDTH
    return mixed


def hash_windows(
    hashes: np.ndarray, window_size: int, current_size: int = 1
) -> np.ndarray:
    """Hash every sliding window of ``window_size`` words by repeatedly doubling windows of ``current_size`` words."""
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
        current_size += step
    return hashes


@cache
def letter_table() -> np.ndarray:
    """Return a boolean lookup table indicating whether each code point is a letter."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@cache
def _letter_code_point_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_mark = [
        unicodedata.category(chr(code_point))[0] == "M"
        for code_point in range(len(code_points))
    ]
    return np.where(letter_table() | is_mark, code_points, np.uint32(SPACE_BYTE))


def to_letter_code_points(text: str) -> np.ndarray:
    """Return the text's code points, replacing everything except letters and combining marks with a space."""
    return _letter_code_point_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )


def decode_lowercase(text: bytes | None) -> str:
    """Decode UTF-8 bytes and lowercase them. Null becomes empty, and invalid bytes become the replacement character."""
    return (text or b"").decode(errors="replace").lower()
