"""Test the label model's accuracy estimates and the classifier's agreement with manual labels."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from tests.support import rows, values
from trastienda.llm.label_model import ABSTAIN, GOOD, LabelModel
from trastienda.llm.quality_classifier import classify_quality, drop_low_quality
from trastienda.llm.queries import quality_scores, read_table


def generate_low_quality_text(seed: int) -> str:
    # Synthetic text, deliberately corrupted for the test.
    words = generate_text(seed, 150).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 80)][
        seed % 3
    ]


DOCS = [
    (n, generate_low_quality_text(n) if n < 15 else generate_text(n, 40 + 2 * n))
    for n in range(120)
] + edge_case_rows()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.9, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.priors == pytest.approx([0.3, 0.7], abs=0.02)


def test_correlated_abstentions_do_not_penalize_clean_corpus():
    patterns = np.array([[GOOD] * 9, [GOOD] * 2 + [ABSTAIN] * 7])
    assert (
        LabelModel.fit(patterns, np.array([9000, 1000])).chance_good(patterns).min()
        > 0.99
    )


def test_predictions_match_held_out_labels(spark, samples):
    sf_dir = str(samples / "sf0.01")
    labeled_df = quality_scores(spark, sf_dir).join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        rows(
            labeled_df.selectExpr("quality", "int(kept) AS k")
            .groupBy("quality")
            .avg("k")
        )
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_drops_low_quality_and_blank_texts_and_preserves_columns(spark):
    docs_df = create_docs_df(spark, DOCS)
    filtered_df = drop_low_quality(docs_df).filter("doc_id IS DISTINCT FROM 904")
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [
        None,
        None,
        *range(15, 120),
        903,
        905,
        905,
        906,
        906,
    ]


def test_scores_do_not_depend_on_partitioning(spark):
    docs_df = create_docs_df(spark, DOCS)
    result_dfs = (
        classify_quality(docs_df.repartition(n), max_training_docs=90) for n in (1, 5)
    )
    first, second = map(rows, result_dfs)
    assert first == second and len(first) == len(DOCS)
