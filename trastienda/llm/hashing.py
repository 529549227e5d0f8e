"""Executor-side tokenisation and 64-bit hashing of words and n-grams."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, and the multiplier of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
# Non-ASCII spaces and punctuation: Latin-1, general, ideographic and full-width.
_UNICODE_PUNCTUATION = re.compile(
    r"[\x80-\xbf\u2000-\u206f\u3000-\u3004\u3008-\u3020\uff01-\uff0f\uff1a-\uff20]"
)


def normalize_words(text: str | None) -> list[bytes]:
    """Split text into case-folded UTF-8 words without punctuation. None returns an empty list."""
    casefolded = (text or "").casefold()
    if not casefolded.isascii():
        casefolded = _UNICODE_PUNCTUATION.sub(" ", casefolded)
    return casefolded.encode().translate(_ASCII_PUNCTUATION_TO_SPACE).split()


def hash_items(items: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each item."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of `n` consecutive hashes. Fewer than `n` hashes give an empty array."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:n_ngrams]
    for offset in range(1, n):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + n_ngrams]
    return mix64(combined)


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of 64 bits into hashes; the inverse of `unpack_bits`."""
    return np.packbits(bits, bitorder="little").view("<u8")


def signed(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed long."""
    return value - ((value >> 63) << 64)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[starts[i], ends[i])` into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx]
