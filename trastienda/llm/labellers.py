"""Heuristic labelling functions that vote on whether a text is natural prose.

The heuristics overlap by design, because the label model learns only from their agreement. Each
common defect (symbol spam, menus, all caps, keyword stuffing, duplicate lines) triggers several.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from trastienda.llm.label_model import ABSTAIN, BAD, GOOD

# Character class of each byte: "a" for lowercase and non-ASCII, "A" for uppercase, "0" for digits,
# " " for whitespace, "." for prose punctuation and "#" for other symbols.
_CHARACTER_CLASSES = {
    "a": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    "A": string.ascii_uppercase,
    "0": string.digits,
    " ": string.whitespace,
    ".": ".,;:?'\"()-",
}
CHAR_SHAPE_TABLE = bytes(
    ord(
        next(
            (
                shape
                for shape, chars in _CHARACTER_CLASSES.items()
                if chr(byte) in chars
            ),
            "#",
        )
    )
    for byte in range(256)
)


class TextProfile:
    """Text features used by the labellers. The text must contain at least one word."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.shape = text.translate(CHAR_SHAPE_TABLE) + b" "
        self.words = text.split()
        self.word_counts = Counter(self.words)
        self.ink = len(self.shape) - self.shape.count(b" ")

    def share_of_ink(self, *char_classes: bytes) -> float:
        return sum(map(self.shape.count, char_classes)) / self.ink

    def per_word(self, count: float) -> float:
        return count / len(self.words)

    def missing_vocabulary(self) -> float:
        """Return the relative shortfall in vocabulary size against the Heaps' law estimate."""
        return 1 - len(self.word_counts) / len(self.words) ** 0.85

    def compression_gain(self) -> float:
        return 1 - len(zlib.compress(self.text, 1)) / len(self.text)

    def repeated_line_share(self) -> float:
        lines = self.text.split(b"\n")
        return 1 - sum(map(len, set(lines))) / sum(map(len, lines))

    def repeated_pair_share(self) -> float:
        return 1 - self.per_word(1 + len(set(zip(self.words, self.words[1:]))))


@dataclass(frozen=True)
class Labeller:
    """A threshold rule that votes GOOD at or below `good_to` and BAD at or above `bad_from`.

    It abstains between the thresholds and on texts with fewer than `min_words` words.
    """

    name: str
    measure: Callable[[TextProfile], float]
    good_to: float
    bad_from: float
    min_words: int

    def vote(self, profile: TextProfile) -> int:
        if len(profile.words) < self.min_words:
            return ABSTAIN
        value = self.measure(profile)
        return (
            GOOD
            if value <= self.good_to
            else BAD if value >= self.bad_from else ABSTAIN
        )


LABELLERS = (
    Labeller("symbols", lambda p: p.share_of_ink(b"#"), 0.02, 0.06, 1),
    Labeller(
        "words ending in symbols",
        lambda p: p.per_word(p.shape.count(b"# ")),
        0.05,
        0.2,
        1,
    ),
    Labeller("non-letters", lambda p: p.share_of_ink(b"#", b"0", b"."), 0.1, 0.3, 5),
    Labeller("capitals", lambda p: p.share_of_ink(b"A"), 0.15, 0.4, 3),
    Labeller(
        "commonest word",
        lambda p: p.per_word(max(p.word_counts.values())),
        0.15,
        0.25,
        20,
    ),
    Labeller("reused words", TextProfile.missing_vocabulary, 0.2, 0.45, 10),
    Labeller("repeated word pairs", TextProfile.repeated_pair_share, 0.25, 0.4, 5),
    Labeller("repeated lines", TextProfile.repeated_line_share, 0.1, 0.3, 10),
    Labeller("compressible", TextProfile.compression_gain, 0.62, 0.7, 20),
)


def apply_labellers(text: bytes) -> list[int]:
    """Return each labeller's vote. The text must contain at least one word."""
    profile = TextProfile(text)
    return [labeller.vote(profile) for labeller in LABELLERS]
