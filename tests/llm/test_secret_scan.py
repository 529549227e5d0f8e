"""Test pattern-based and randomness-based secret detection. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import find_pattern_secrets
from tests.llm.corpus import create_docs_df, edge_case_rows
from tests.support import collect_tuples, rows
from trastienda.llm.queries import secrets
from trastienda.llm.randomness import ENCODINGS, normal_tail
from trastienda.llm.secret_scan import scan_secrets

FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "\n",
    "AKIA",
    "x",
]
FRAGMENTS += [
    "EXAMPLE0",
    "0123456789abcdef",
    "0123456789abcdef",
    "token=",
    "secret = '",
]
NON_RANDOM_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "getAccountBalanceForCurrentUser",
    "THIS_IS_A_VERY_LONG_CONSTANT",
    "usr/local/share/applications/editor",
    "0" * 40,
    "deadbeef00" * 6,
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(200)]
    docs = [
        *enumerate([*texts, "token: token: abcdefgh", "token=abcdefgh " * 5000]),
        *edge_case_rows(),
    ]
    result_rows = scan_secrets(create_docs_df(spark, docs)).collect()
    pattern_spans = [
        (n, tuple(tuple(s) for s in spans if s.kind != "random"))
        for n, spans in result_rows
    ]
    assert Counter(pattern_spans) == Counter(
        (n, tuple(find_pattern_secrets(text))) for n, text in docs
    )
    assert {span.kind for _, spans in result_rows for span in spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_random_tokens_are_flagged_and_words_are_not(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(e.alphabet, k=n)) for e in ENCODINGS for n in range(24, 90)
    ]
    docs_df = create_docs_df(
        spark, enumerate(f"é ({token})" for token in [*NON_RANDOM_TOKENS, *keys])
    )
    spans_df = (
        scan_secrets(docs_df)
        .selectExpr("doc_id", "inline(spans)")
        .filter("kind = 'random'")
    )
    flagged = {
        n - len(NON_RANDOM_TOKENS): span
        for n, *span in rows(spans_df, "doc_id", "start", "end")
    }
    assert min(flagged) >= 0 and len(flagged) >= 0.98 * len(keys)
    assert all(span == [3, 3 + len(keys[n])] for n, span in flagged.items())


def test_normal_tail_approximation_is_within_tolerance(spark):
    z_scores = [-2.0, 0.0, 0.5, 2.0, 6.0]
    (tail_probs,) = collect_tuples(
        spark.range(1).select(*(normal_tail(F.lit(z)) for z in z_scores))
    )
    assert tail_probs == pytest.approx(
        [NormalDist().cdf(-z) for z in z_scores], rel=0.003
    )


def test_query_returns_sha256_of_pattern_spans(spark, tmp_path):
    create_docs_df(spark, [(1, "token=" + "a" * 32)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = "assign:0:38,hex:6:38"
    digest = hashlib.sha256(expected_spans.encode()).hexdigest()
    assert collect_tuples(secrets(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, expected_spans)
    ]


def test_query_reports_full_assignment_span_but_checks_value_length(spark, tmp_path):
    texts = [
        "😀 API_KEY' : 'AKIAAAAAAAAAAAAA'",
        "password = 1234567",
        "token=a token=abcdefgh",
    ]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = ["assign:2:30,access:14:30", "", "assign:8:22"]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans]
    actual = rows(
        secrets(spark, str(tmp_path)), "doc_id", "n_assign", "base_sha256", "spans"
    )
    assert actual == list(zip(range(3), [1, 0, 1], digests, expected_spans))


def test_handles_empty_input(spark):
    assert scan_secrets(create_docs_df(spark, [])).isEmpty()
