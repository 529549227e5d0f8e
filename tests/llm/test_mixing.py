"""Test that mixing meets source targets, interleaves sources evenly and preserves the text."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.brute_force import words
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import rows
from trastienda.llm.mixing import Mix, MixSettings, cyclic_weights, schedule_blocks
from trastienda.operators.frames import create_small_df

SETTINGS = MixSettings(block_words=64)


def create_mix(spark, docs: list[tuple], partitions: int = 3) -> Mix:
    df = create_small_df(spark, docs, "doc_id long, text string, source string")
    df = df.selectExpr("*", "'extra' AS size", "'extra' AS origin").repartition(
        partitions
    )
    return Mix(df, cyclic_weights(df, (5, 2, 1)), SETTINGS)


def test_schedule_follows_van_der_corput_sequence(spark):
    quotas = {"a": 50, "b": 0, "c": 21, "d": 9}
    block_sources = [source for source, count in quotas.items() for _ in range(count)]
    bit_reversed = (int(f"{n:07b}"[::-1], 2) for n in range(128))
    order = [
        block_sources[index] for index in bit_reversed if index < len(block_sources)
    ]
    expected = [
        (slot, source, order[:slot].count(source)) for slot, source in enumerate(order)
    ]

    quotas_df = create_small_df(spark, quotas.items(), "origin string, quota long")
    assert rows(schedule_blocks(quotas_df, block_words=1)) == expected
    assert all(
        abs(block - slot * quotas[source] / 80) <= 3 for slot, source, block in expected
    )


def test_targets_are_capped_redistributed_and_met_deterministically(spark):
    doc_counts = {"B": 2, "a": 40, "é": 40, None: 18}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    usage_df = create_mix(spark, docs).usage()
    # Of 1,500 words, the weight-5 sources are capped at 40 and 360; the others split 1,100.
    expected = [(None, 180, 360, 360), ("B", 20, 40, 40)]
    expected += [
        ("a", 400, pytest.approx(2200 / 3), 733),
        ("é", 400, pytest.approx(1100 / 3), 367),
    ]
    assert (
        rows(usage_df.groupBy("source", "source_size", "target").sum("taken"))
        == expected
    )
    assert usage_df.filter("taken > 2 * size").isEmpty()
    assert rows(usage_df) == rows(create_mix(spark, docs[::-1], partitions=1).usage())


def test_chunks_fill_slots_and_reconstruct_documents(spark):
    whitespace_docs = [
        (n, f"\n {generate_text(n, 50)}\t\n{generate_text(-n, 40)} ", "a")
        for n in range(1, 9)
    ]
    docs = [
        *whitespace_docs,
        *((*row, "b") for row in edge_case_rows()),
        (*edge_case_rows()[5], "c"),
    ]
    mix = create_mix(spark, docs)
    chunks = mix.texts().orderBy("slot", "offset").collect()
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in docs
    )

    slot_sizes, rebuilt = Counter(), defaultdict(str)
    for chunk in chunks:
        assert (chunk.offset, chunk.n_words) == (
            slot_sizes[chunk.slot],
            len(words(chunk.text)),
        )
        slot_sizes[chunk.slot] += chunk.n_words
        rebuilt[chunk.doc_id, chunk.epoch] += chunk.text
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(count != SETTINGS.block_words for count in slot_sizes.values()) <= 3
    assert slot_sizes.total() == sum(row.taken for row in usage)
    assert all(
        rebuilt[doc_id, epoch] == text
        for doc_id, text, _ in whitespace_docs
        for epoch in (0, 1)
    )
