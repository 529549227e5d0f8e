"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from tests.llm.brute_force import edit_distance, remove_duplicate_lines
from tests.llm.corpus import create_docs_df, edge_case_rows
from tests.support import collect_tuples, rows
from trastienda.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    within_edit_distance,
)


def generate_near_duplicate_lines(seed: int) -> list[str]:
    """Generate texts whose lines differ by a few random edits, using a tiny vocabulary."""
    rng, lines = random.Random(seed), []
    for _ in range(40):
        base_words = rng.choices("abcde", k=rng.randint(1, 22))
        for _ in range(8):
            words = list(base_words)
            for _ in range(rng.randint(0, 3)):
                position = rng.randint(0, len(words))
                inserted = rng.choices("abcde", k=rng.randint(0, 1))
                words[position : position + rng.randint(0, 1)] = inserted
            lines.append(" ".join(words))
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


def test_bounded_edit_distance_matches_full_edit_distance():
    strings = [
        "".join(letters) for n in range(5) for letters in product("ab", repeat=n)
    ]
    for a, b, max_edits in product(strings, strings, range(3)):
        assert within_edit_distance(a, b, max_edits) == (
            edit_distance(a, b) <= max_edits
        )


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 5), (2, 3)])
def test_line_dedup_matches_brute_force(spark, as_if_large, max_edits, min_words):
    boilerplate = [f"Posted by user{n} on the message board" for n in range(150)]
    texts = [*generate_near_duplicate_lines(max_edits), *boilerplate]
    docs_df = create_docs_df(spark, reversed(list(enumerate(texts))))
    deduped_df = drop_repeated_lines(docs_df, max_edits, min_words)
    assert deduped_df.columns == docs_df.columns
    expected = remove_duplicate_lines(texts, max_edits, min_words)
    assert rows(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_handles_edge_case_rows(spark):
    whitespace_docs = [
        (1, "Yes sir\n\n Yes\tsir\r\nYes madam\n"),
        (2, "Yes sir"),
        (None, "Yes madam"),
    ]
    unchanged = [
        (n, 0 if t is None else t.count("\n") + 1, 0, t) for n, t in edge_case_rows()
    ]
    expected = [
        (1, 5, 1, "Yes sir\n\nYes madam\n"),
        (2, 1, 1, ""),
        (None, 1, 1, ""),
        *unchanged,
    ]
    result_df = dedup_lines(
        create_docs_df(spark, [*whitespace_docs, *edge_case_rows()])
    )
    assert Counter(collect_tuples(result_df)) == Counter(expected)


def test_min_words_must_exceed_max_edits(spark):
    with pytest.raises(ValueError):
        dedup_lines(create_docs_df(spark, []), max_edits=2, min_words=2)
