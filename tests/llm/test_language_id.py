"""Test cross-parsing phrase counts and language identification on synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from tests.support import collect_tuples, rows
from trastienda.llm.language_id import SuffixAutomaton, fit_language_identifier
from trastienda.llm.queries import languages, read_table
from trastienda.operators.frames import create_small_df

OTHER_SYLLABLES = "sch ung ei pf keit zu über ach".split()


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("sample_length", [0, 1, 30, 2000])
def test_phrase_counts_match_brute_force(sample_length):
    rng = random.Random(sample_length)
    sample = bytes(rng.choices(b"abc", k=sample_length))
    texts = [bytes(rng.choices(b"aaabbbcccd", k=n)) for n in range(60)]
    padded_texts = np.array([list(text.ljust(64, b"\xff")) for text in texts], np.uint8)
    counts = SuffixAutomaton.of(sample).count_phrases(padded_texts)
    assert counts.tolist() == [count_greedy_phrases(text, sample) for text in texts]


def test_held_out_accuracy(spark, samples):
    sf_dir = str(samples / "sf0.01")
    predictions_df = languages(spark, sf_dir).join(
        read_table(spark, sf_dir, "documents"), "doc_id"
    )
    metric_exprs = (
        "avg(int(held_out))",
        "avg(IF(held_out, int(lang = lang_pred), NULL))",
    )
    ((held_out_fraction, accuracy),) = collect_tuples(predictions_df, *metric_exprs)
    assert 0.2 < held_out_fraction < 0.3 and accuracy >= 0.98


def test_handles_edge_case_rows_ties_and_tiny_samples(spark):
    labeled_rows = [
        ("aa", generate_text(1, 900)),
        ("ab", generate_text(1, 900)),
        ("b", generate_text(2, 900, OTHER_SYLLABLES)),
        ("c", "q"),
    ]
    invalid_rows = [(None, generate_text(3, 50)), ("d", None), ("e", "123")]
    model = fit_language_identifier(
        create_small_df(spark, labeled_rows + invalid_rows, "lang string, text string")
    )
    mixed_text = f"{generate_text(4, 100)} {generate_text(5, 3000, OTHER_SYLLABLES)}"
    predictions_df = model.predict(
        create_docs_df(spark, [(1, mixed_text), (2, "12 + 3"), *edge_case_rows()])
    )
    predictions = rows(predictions_df, "doc_id", "lang_pred", "round(score, 2)")
    assert len(predictions) == 2 + len(edge_case_rows())
    assert {(1, "b", 1.0), (903, "aa", 0.5), (None, "aa", 0.5)} <= set(predictions)
    assert [doc_id for doc_id, *rest in predictions if rest == ["und", 0]] == [
        2,
        900,
        901,
        902,
    ]
    assert model.predict(create_docs_df(spark, [])).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_identifier(
        create_small_df(spark, [], "lang string, text string")
    )
    assert collect_tuples(model.predict(create_docs_df(spark, [(1, "hello")]))) == [
        (1, "und", 0.0, None)
    ]
