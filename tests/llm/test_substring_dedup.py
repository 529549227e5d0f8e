"""Test substring deduplication against a brute-force count of substrings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.brute_force import find_repeated_spans
from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from trastienda.llm.phrases import PhraseParser
from trastienda.llm.substring_dedup import remove_duplicate_substrings


def generate_overlapping_texts(length: int) -> list[str]:
    """Generate texts from overlapping slices of one passage, repeating patterns and unique text."""
    rng = random.Random(length)
    passage = generate_text(0, 3 * length)

    def generate_segment() -> str:
        start = rng.randrange(len(passage))
        size = rng.randint(length // 2, 2 * length)
        pattern = rng.choice(["a", "ab", "\0", "For ", passage[:23]])
        unique_text = generate_text(rng.randrange(10**9), size // 6)
        return rng.choice(
            [*[passage[start : start + size]] * 3, (pattern * size)[:size], unique_text]
        )

    letters = "".join(rng.choices("abcdefgh", k=2 * length))
    at_threshold = [f"{n}{letters[:length]}{n}" for n in range(2)]
    below_threshold = [f"{n}{letters[length + 1 :]}{n}" for n in range(2)]
    mixed_texts = [
        "".join(generate_segment() for _ in range(rng.randint(1, 4))) for _ in range(40)
    ]
    return [
        *at_threshold,
        *below_threshold,
        "z" * length,
        "y" * (length + 1),
        *mixed_texts,
    ]


def test_phrase_boundaries_are_shift_invariant():
    parser = PhraseParser(200)
    text = generate_text(1, 500).encode()
    starts, ends = parser.phrases(text)
    shifted_starts, _ = parser.phrases(b"x" * 17 + text)
    assert set(starts[1:] + 17) <= set(shifted_starts)
    assert list(ends[:-1] - starts[1:]) == [parser.trigger_length] * (len(starts) - 1)


@pytest.mark.parametrize(
    ("length", "max_bucket"), [(200, 20_000), (200, 2), (24, 20_000), (8, 50)]
)
def test_substring_dedup_matches_brute_force(spark, length, max_bucket):
    docs = [*enumerate(generate_overlapping_texts(length)), *edge_case_rows()]
    reference = find_repeated_spans([text for _, text in docs], length)
    expected = Counter(
        (doc[0], tuple(spans), remaining)
        for doc, (spans, remaining) in zip(docs, reference)
    )
    result_rows = remove_duplicate_substrings(
        create_docs_df(spark, docs), length, max_bucket
    ).collect()
    assert (
        Counter(
            (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result_rows
        )
        == expected
    )
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in result_rows)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).isEmpty()
