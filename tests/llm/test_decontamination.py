"""Test benchmark leak detection against a brute-force search. Benchmark items are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import max_window_similarity
from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from tests.support import collect_tuples, rows, values
from trastienda.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from trastienda.operators.frames import create_small_df

BENCHMARK_ITEMS = [
    (1, generate_text(1, 20)),
    (2, generate_text(2, 60)),
    (3, generate_text(3, 5)),
    (4, "Too short."),
    (5, None),
]


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "other" if n in positions else word for n, word in enumerate(text.split())
    )


DOCS = [
    (0, f"{generate_text(10, 700)} {BENCHMARK_ITEMS[0][1]} {generate_text(11, 30)}"),
    (
        1,
        f"“{BENCHMARK_ITEMS[1][1].upper().replace(' ', ' —\n')}”!! {BENCHMARK_ITEMS[2][1]}",
    ),
    (2, f"{generate_text(12, 9)} {replace_words(BENCHMARK_ITEMS[1][1], 30)}"),
    (3, replace_words(BENCHMARK_ITEMS[1][1], 10, 25, 40)),
    (4, "Too short. " + generate_text(13, 50)),
    (4, BENCHMARK_ITEMS[0][1]),
    (None, BENCHMARK_ITEMS[0][1].rpartition(" ")[0]),
    *edge_case_rows(),
]


@pytest.fixture
def items(spark):
    return create_small_df(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0]], "item_id long, text string"
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (20, 7), (9, 4)])
def test_hamming_index_radius_search_matches_brute_force(radius, blocks):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 24, False)) for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius, blocks).within_radius(queries) == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(shard_bytes=100)]
)
def test_find_leaks_matches_brute_force(spark, items, search):
    def get_expected_leaks(text: str | None) -> tuple:
        scores = (
            (item_id, max_window_similarity(text, item))
            for item_id, item in BENCHMARK_ITEMS
        )
        return tuple(score for score in scores if score[1] >= 0.8)

    result_rows = find_leaks(create_docs_df(spark, DOCS), items, search).collect()
    actual = Counter(
        (row.doc_id, tuple(leak[:2] for leak in row.leaks)) for row in result_rows
    )
    assert actual == Counter(
        (doc_id, get_expected_leaks(text)) for doc_id, text in DOCS
    )
    flagged = {row.doc_id: row for row in result_rows if row.contaminated}
    assert flagged.keys() == {0, 1, 2, 4, None}
    assert (
        tuple(flagged[0].leaks[0]) == (1, 1.0, 700, 20, True)
        and flagged[2].similarity < 1
    )


def test_drop_contaminated_keeps_clean_documents_and_all_columns(spark, items):
    docs_df = create_docs_df(spark, DOCS[:6])
    clean_df = drop_contaminated(docs_df, items, LeakSearchConfig(shard_bytes=100))
    assert (clean_df.columns, values(clean_df, "doc_id")) == (docs_df.columns, [3, 4])


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(shard_bytes=200)]
)
def test_detects_long_item_lines_but_prefers_whole_item_match(spark, search):
    passage = generate_text(20, 50)
    question = generate_text(21, 8)
    answer = generate_text(22, 7)
    item = f"{passage}\n{question}\n{answer}"
    texts = [
        replace_words(item, 20),
        f"{passage} {generate_text(23, 20)}",
        question,
        answer,
    ]
    docs_df = create_docs_df(
        spark, [(n, f"{generate_text(n, 30)} {text}") for n, text in enumerate(texts)]
    )
    result_df = find_leaks(
        docs_df,
        create_small_df(spark, [(7, item)], "item_id long, text string"),
        search,
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)")
    assert rows(leaks_df, "doc_id", "item_id", "first_word", "n_words", "whole") == [
        (0, 7, 30, 65, True),
        (1, 7, 30, 50, False),
        (2, 7, 30, 8, False),
    ]


def test_shared_instruction_alone_is_not_a_leak(spark):
    instruction = generate_text(30, 12)
    texts = [f"{instruction}\n{generate_text(40 + n, 30)}" for n in range(11)]
    items_df = create_small_df(spark, enumerate(texts), "item_id long, text string")
    docs_df = create_docs_df(
        spark, [(1, f"{generate_text(1, 40)} {instruction}"), (2, texts[3])]
    )
    assert rows(find_leaks(docs_df, items_df), "doc_id", "leaks.item_id") == [
        (1, []),
        (2, [3]),
    ]


def test_handles_empty_inputs(spark, items):
    assert find_leaks(create_docs_df(spark, []), items).isEmpty()
    assert collect_tuples(
        find_leaks(create_docs_df(spark, DOCS[:1]), items.limit(0))
    ) == [(0, False, 0.0, [])]
