"""Test SimHash fingerprints and near-duplicate groups against the reference implementations."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.brute_force import hamming_components, simhash
from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from tests.support import collect_tuples, values
from trastienda.llm.hashing import signed
from trastienda.llm.pigeonring import find_hamming_edges
from trastienda.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from trastienda.operators.frames import create_small_df

LONG_TEXT = generate_text(1, 2000)
DOCS = [
    *enumerate(
        [LONG_TEXT, LONG_TEXT + " more", "One", "oNE", "one two", "a b c d", "É", "é"]
    ),
    *edge_case_rows(),
]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (expected,) = spark.sql("SELECT xxhash64('one two')").first()
    assert signed(fingerprint(" One\tTWO ", 3)) == expected


def test_groups_match_brute_force(spark):
    fingerprints = [simhash(text) for _, text in DOCS]
    groups = hamming_components(fingerprints, 3)
    expected = [
        (doc[0], f"{fp:016x}", DOCS[root][0])
        for doc, fp, root in zip(DOCS, fingerprints, groups)
    ]
    assert groups[:4] == [0, 0, 2, 2]
    assert Counter(
        collect_tuples(find_near_duplicate_groups(create_docs_df(spark, DOCS)))
    ) == Counter(expected)


def test_splitting_oversized_buckets_preserves_connected_components(spark, as_if_large):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(64) for _ in range(20)} | {0}
    while len(fingerprints) < 600:
        flipped_bits = rng.sample(range(0, 64, 3), rng.randint(1, 5))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(fingerprints)
    df = create_small_df(
        spark, [[signed(value)] for value in fingerprints], "fingerprint long"
    )

    groups = {signed(value): n for n, value in enumerate(fingerprints)}
    for a, b in set(
        collect_tuples(find_hamming_edges(df, max_distance=3, max_bucket=8))
    ):
        low, high = sorted((groups[a], groups[b]))
        groups = {
            value: low if group == high else group for value, group in groups.items()
        }
    assert list(groups.values()) == hamming_components(fingerprints, 3)


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = create_docs_df(spark, DOCS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [
        None,
        None,
        0,
        2,
        4,
        5,
        6,
        7,
        900,
        903,
        904,
        905,
        906,
        906,
    ]
