"""Prefix-free parsing of a single text, and suffix sorting based on that parse.

A text is split into phrases that start with one trigger string and end with the next, so identical
content is split the same way at any offset. Each text suffix is a phrase suffix followed by a
suffix of the parse. No phrase suffix is a prefix of another, since each ends at its first trigger,
so sorting by those two parts groups suffixes with a common prefix (Boucher et al., "Prefix-free
parsing for building big BWTs", 2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trastienda.llm.hashing import GOLDEN_RATIO_64


@dataclass(frozen=True)
class PhraseParser:
    """Splits text so that nearly every substring of `min_length` bytes contains a full phrase.

    A trigger is a string whose middle has the strictly lowest rolling hash within `reach` positions
    on either side. This spaces triggers far more evenly than testing the hash modulo a prime.
    """

    min_length: int

    @property
    def reach(self) -> int:
        return max(self.min_length // 10, 1)

    @property
    def hashed_bytes(self) -> int:
        return min(self.reach + 1, 8)

    @property
    def trigger_length(self) -> int:
        return 2 * self.reach + self.hashed_bytes

    def phrases(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase start and end offsets for a text of at least `min_length` bytes."""
        boundaries = self._triggers(text)
        boundaries = boundaries[boundaries > 0]
        return np.append(0, boundaries), np.append(
            boundaries + self.trigger_length, len(text)
        )

    def _triggers(self, text: bytes) -> np.ndarray:
        # Base-256 Karp-Rabin hash: read each window as an integer and multiply by an odd constant.
        n_windows = len(text) - self.hashed_bytes + 1
        window_values = np.ndarray(n_windows, "<u8", text + bytes(8), strides=(1,))
        multiplier = GOLDEN_RATIO_64 << np.uint64(64 - 8 * self.hashed_bytes)
        hashes = (window_values * multiplier >> np.uint64(32)).astype(np.uint32)

        rolling_min, width = hashes, 1
        while width < self.reach:
            step = min(width, self.reach - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        neighbour_min = np.minimum(
            rolling_min[: -self.reach - 1], rolling_min[self.reach + 1 :]
        )
        return np.flatnonzero(hashes[self.reach : -self.reach] < neighbour_min)


class SortedStrings:
    """Lexicographic ranks of byte strings, with their longest common prefix (LCP) array."""

    def __init__(self, strings: list[bytes]) -> None:
        padded = np.array(strings, f"S{max(map(len, strings)) + 1}")
        distinct, self._ranks = np.unique(padded, return_inverse=True)
        byte_matrix = distinct.view(np.uint8).reshape(len(distinct), -1)
        self._common = np.append(
            0, (byte_matrix[1:] != byte_matrix[:-1]).argmax(axis=1)
        )

    def ranks_at(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        """Rank the strings at `indices` by their first `prefix_length` bytes.

        Each selected string must be at least that long.
        """
        return np.cumsum(self._common < prefix_length)[self._ranks[indices]]


def find_unique_suffixes(
    contexts: list[bytes],
    boundaries: np.ndarray,
    n_starts: np.ndarray,
    prefix_length: int,
) -> np.ndarray:
    """Return a (context, start) mask of the suffixes whose first `prefix_length` bytes are unique.

    A context's suffixes start at its first `n_starts` bytes, and its next phrase at `boundaries`.
    The dictionary is sorted by reversed phrase, which ranks phrase suffixes of every length at
    once. Parse suffixes are sorted by their underlying text. For each phrase suffix length,
    sorting by both ranks makes equal corpus suffixes adjacent.
    """
    context_boundaries = list(zip(contexts, boundaries.tolist()))
    dictionary = SortedStrings(
        [context[:boundary][::-1] for context, boundary in context_boundaries]
    )
    parse = SortedStrings(
        [context[boundary:] for context, boundary in context_boundaries]
    )

    is_unique = np.zeros((len(contexts), n_starts.max()), bool)
    for length in range(1, boundaries.max() + 1):
        indices = np.flatnonzero(
            (boundaries >= length) & (boundaries - length < n_starts)
        )
        ranks = dictionary.ranks_at(length, indices) << 32 | parse.ranks_at(
            prefix_length - length, indices
        )
        order = np.argsort(ranks)
        rank_changes = np.diff(ranks[order], prepend=-1, append=-1) != 0
        unique_indices = indices[order[rank_changes[:-1] & rank_changes[1:]]]
        is_unique[unique_indices, boundaries[unique_indices] - length] = True
    return is_unique


def runs(mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row indices (if any), starts and ends of the runs of True along the last axis."""
    *rows, edges = np.nonzero(np.diff(mask, axis=-1, prepend=False, append=False))
    return *(row[::2] for row in rows), edges[::2], edges[1::2]


def coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions below `length` covered by any [start, end) range."""
    start_counts = np.bincount(starts.clip(0, length), minlength=length + 1)
    end_counts = np.bincount(ends.clip(0, length), minlength=length + 1)
    return np.cumsum(start_counts - end_counts)[:length] > 0
