"""Test the text statistics and the likelihood-ratio filter used by the quality rules."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import ngrams, text_counts, words
from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from tests.support import collect_tuples, get_physical_plan, rows
from trastienda.llm.quality_rules import apply_quality_rules
from trastienda.llm.queries import read_table, rule_verdicts

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_reference_and_only_base_rules_apply_without_trusted_docs(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "#é\n", " \n", "c\r\n"], k=n))
        for n in range(120)
    ]
    docs = [
        *enumerate([*texts, "x " * 5, "x " * 6, "ab c d e f a bc d e f"]),
        *edge_case_rows(),
    ]

    def get_expected_row(doc_id: int | None, text: str | None) -> tuple:
        counts = text_counts(text)
        failed = counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        return doc_id, *counts, failed, not failed

    result_df = apply_quality_rules(
        create_docs_df(spark, docs), create_docs_df(spark, [])
    )
    actual = collect_tuples(result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    assert Counter(actual) == Counter(get_expected_row(*doc) for doc in docs)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_log_ratio_is_smoothed_mean_over_unigrams_and_bigrams(spark):
    def count_ngrams(*texts: str) -> Counter:
        return Counter(
            gram for text in texts for n in (1, 2) for gram in ngrams(words(text), n)
        )

    texts = [generate_text(1, 30), generate_text(1, 20), "buy now " * 20]
    raw_counts = count_ngrams(*texts)
    trusted_counts = count_ngrams(texts[0])
    scale = trusted_counts.total() / raw_counts.total()

    def compute_log_ratio(text: str) -> float:
        grams = list(count_ngrams(text).elements())
        return sum(
            math.log((trusted_counts[g] + 5) / (raw_counts[g] * scale + 5))
            for g in grams
        ) / len(grams)

    docs_df = create_docs_df(spark, enumerate(texts))
    result_df = apply_quality_rules(
        docs_df, docs_df.filter("doc_id = 0"), buckets=2**30
    )
    actual = [value for _, value in rows(result_df, "doc_id", "log_ratio")]
    assert actual == pytest.approx(
        [compute_log_ratio(text) for text in texts], abs=1e-5
    )


def test_log_ratio_rejects_low_quality_docs_that_pass_base_rules(spark, samples):
    sf_dir = str(samples / "sf0.01")
    passed_df = rule_verdicts(spark, sf_dir).filter("NOT base_failed")
    labeled_df = passed_df.join(read_table(spark, sf_dir, "labels"), "doc_id", "left")
    keep_rates = dict(
        rows(
            labeled_df.selectExpr("quality", "int(kept) AS k")
            .groupBy("quality")
            .avg("k")
        )
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1 and keep_rates[None] >= 0.85


def test_handles_empty_input(spark):
    assert apply_quality_rules(
        create_docs_df(spark, []), create_docs_df(spark, [])
    ).isEmpty()


def test_small_trusted_sample_generalizes_to_held_out_documents(spark, samples):
    docs_df = spark.read.parquet(str(samples / "sf0.01" / "documents.parquet"))
    labels_df = spark.read.parquet(str(samples / "sf0.01" / "labels.parquet"))
    is_trusted = F.expr("quality = 1 AND crc32(string(doc_id)) % 2 = 0")
    result_df = apply_quality_rules(
        docs_df, docs_df.join(labels_df.filter(is_trusted), "doc_id", "left_semi")
    )
    held_out_df = result_df.filter("NOT base_failed").join(
        labels_df.filter(~is_trusted), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.25


def test_all_documents_labeled_good_are_trusted(spark, tmp_path):
    ids_df = spark.range(25_000).toDF("doc_id")
    docs_df = ids_df.selectExpr("doc_id", "'word' || doc_id AS text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    ids_df.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert rows(rule_verdicts(spark, str(tmp_path)).select("log_ratio").distinct()) == [
        (0.0,)
    ]
