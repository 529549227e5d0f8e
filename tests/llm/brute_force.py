"""Brute-force Python reference implementations used to verify the Spark operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def max_window_similarity(text: str | None, item: str | None) -> float:
    def get_shingles(content: str | None) -> list[tuple]:
        return ngrams(re.findall(r"[^\W_]+", (content or "").casefold()), 5)

    def total_weight(counts: Counter) -> int:
        return sum(len("".join(shingle).encode()) * n for shingle, n in counts.items())

    item_counts = Counter(get_shingles(item))
    text_shingles = get_shingles(text)
    if item_counts.keys().isdisjoint(text_shingles):
        return 0.0
    windows = map(
        Counter, ngrams(text_shingles, min(item_counts.total(), len(text_shingles)))
    )
    return max(
        total_weight(item_counts & window) / total_weight(item_counts | window)
        for window in windows
    )


def edit_distance(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def remove_duplicate_lines(
    texts: Sequence[str | None], max_edits: int, min_words: int
) -> list:
    seen_lines: list[list[str]] = []

    def is_near_duplicate(a: list[str], b: list[str]) -> bool:
        comparable = (
            min(len(a), len(b)) >= min_words and abs(len(a) - len(b)) <= max_edits
        )
        return a == b or comparable and edit_distance(a, b) <= max_edits

    def should_keep(line: str) -> bool:
        tokens = words(line)
        is_duplicate = bool(tokens) and any(
            is_near_duplicate(tokens, seen) for seen in seen_lines
        )
        seen_lines.append(tokens)
        return not is_duplicate

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = ngrams(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    ]
    return int("".join(majority_bits) or "0", 2)


def hamming_components(fingerprints: Sequence[int], max_distance: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    components = np.full(len(values), -1)
    for root in range(len(values)):
        stack = [root] if components[root] < 0 else []
        while stack:
            within_distance = (
                np.bitwise_count(values ^ values[stack.pop()]) <= max_distance
            )
            neighbors = np.flatnonzero(within_distance & (components < 0))
            components[neighbors] = root
            stack.extend(neighbors)
    return components.tolist()


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + length] for t in encoded for i in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], remaining)
        )
    return results


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            rf"""(?ai){key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def text_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = ngrams(tokens, 5)
    counts = Counter(windows)
    repeated = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
