"""Classify text quality with weak supervision, without manually labelled data.

Heuristic labellers vote on every document. A label model, fitted on corpus-wide vote pattern
counts, converts the votes into soft labels, which are used to train a logistic regression on
hashed features. The regression also scores documents on which the labellers abstain or disagree
(Ratner et al., "Data programming: creating large training sets, quickly", NeurIPS 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trastienda.llm.hashing import GOLDEN_RATIO_64, hash_items, ngram_hashes, mix64
from trastienda.llm.label_model import LabelModel, logistic
from trastienda.llm.labellers import LABELLERS, CHAR_SHAPE_TABLE, apply_labellers
from trastienda.llm.tasks import map_rows, staged
from trastienda.operators.dedup import first_per_key

_MIN_UPDATES = 10_000
_MIN_EPOCHS = 3
_LEARNING_RATE = 1.0


def hashed_features(text: bytes, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices and values of a unit-norm feature vector for a non-blank text.

    Features are words, word shapes, and log2-bucketed text length, word frequencies and trigram
    frequencies. Square-root scaling keeps the most frequent features from dominating.
    """

    def hash_count_buckets(frequencies: np.ndarray, namespace: int) -> np.ndarray:
        return np.repeat(
            mix64(np.log2(frequencies).astype(np.uint64) + np.uint64(64 * namespace)),
            frequencies,
        )

    word_hashes = hash_items(text.lower().split())
    feature_hashes = [
        word_hashes,
        hash_items(text.translate(CHAR_SHAPE_TABLE).split()) + GOLDEN_RATIO_64,
        hash_count_buckets(np.array([len(word_hashes)]), namespace=1),
        hash_count_buckets(np.unique_counts(word_hashes).counts, namespace=2),
        hash_count_buckets(
            np.unique_counts(ngram_hashes(word_hashes, 3)).counts, namespace=3
        ),
    ]
    feature_ids = (np.concatenate(feature_hashes) % np.uint64(dimensions)).astype(
        np.int32
    )
    indices, counts = np.unique(feature_ids, return_counts=True)
    return indices, np.sqrt(counts / len(feature_ids))


@dataclass(frozen=True)
class QualityClassifier:
    """A linear classifier over `hashed_features`, and the label model used to train it."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, max_training_docs: int = 10_000, dimensions: int = 2**16
    ) -> QualityClassifier:
        """Fit the classifier on the `text` column of `docs`.

        The label model uses the votes on all documents. The classifier is trained on at most
        `max_training_docs` distinct texts, those with the lowest hashes. Null and blank texts are
        ignored; without any training data, the classifier accepts every non-blank text.
        """
        texts = docs.select(
            F.xxhash64("text").alias("lot"), F.col("text").cast("binary")
        )
        votes = staged(map_rows(texts, _emit_votes, "lot long, votes array<tinyint>"))
        # There are at most 3 ** len(LABELLERS) patterns to collect, regardless of corpus size.
        pattern_counts = sorted(votes.groupBy("votes").count().collect())
        patterns = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
            -1, len(LABELLERS)
        )
        label_model = LabelModel.fit(
            patterns, np.array([count for _, count in pattern_counts])
        )
        if not pattern_counts:
            return cls(label_model, np.zeros(dimensions), np.inf)

        sampled_hashes = (
            votes.select("lot").distinct().orderBy("lot").limit(max_training_docs)
        )
        sample_size, max_hash = sampled_hashes.agg(F.count("*"), F.max("lot")).first()
        sample = first_per_key(texts.filter(F.col("lot") <= max_hash), ["lot"], ["lot"])
        epochs = max(_MIN_EPOCHS, _MIN_UPDATES // sample_size)
        weights, intercept = _train(sample, label_model, dimensions, epochs)
        return cls(label_model, np.array(weights), intercept)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null and blank texts score 0."""
        weights, intercept = self.weights, self.intercept

        def score_text(data: bytes | None) -> float:
            if not data or data.isspace():
                return 0.0
            indices, values = hashed_features(data, len(weights))
            return round(float(logistic(weights[indices] @ values + intercept)), 6)

        def score_all(texts: pa.Array) -> pa.Array:
            return pa.array([score_text(data.as_py()) for data in texts], pa.float64())

        return F.arrow_udf(score_all, "double")(text.cast("binary"))


def _emit_votes(lot: int, text: bytes | None) -> Iterator[tuple]:
    if text and not text.isspace():
        yield lot, apply_labellers(text)


def _train(
    sample: DataFrame, label_model: LabelModel, dimensions: int, epochs: int
) -> Row:
    """Run SGD in a single task, streaming the bounded sample in deterministic hash order."""

    def build_example(lot: int, text: bytes | None) -> Iterator[tuple]:
        for _, votes in _emit_votes(lot, text):
            soft_label = label_model.chance_good(np.array([votes]))[0]
            yield lot, soft_label, *hashed_features(text, dimensions)

    schema = "lot long, good double, indices array<int>, values array<double>"
    examples = map_rows(sample, build_example, schema).repartition(1)
    epoch_examples = examples.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    )
    shuffled = epoch_examples.sortWithinPartitions("epoch", F.xxhash64("epoch", "lot"))
    run_sgd = partial(_run_sgd, dimensions=dimensions)
    training_data = shuffled.select("good", "indices", "values")
    return training_data.mapInArrow(
        run_sgd, "weights array<double>, intercept double"
    ).first()


def _run_sgd(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Run stochastic gradient descent on the cross-entropy loss for the soft labels in `good`."""
    weights, intercept = np.zeros(dimensions), 0.0
    for batch in batches:
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for soft_label, indices, values in zip(*columns):
            step = _LEARNING_RATE * (
                soft_label - logistic(weights[indices] @ values + intercept)
            )
            weights[indices] += step * values
            intercept += step
    yield pa.record_batch({"weights": [weights], "intercept": [intercept]})


def classify_quality(
    docs: DataFrame, min_score: float = 0.5, **fit_options: int
) -> DataFrame:
    """Fit a classifier on `docs` and return `doc_id`, `score` and `kept` for each input row.

    Null and blank texts are rejected, `min_score` is inclusive, and identical texts get the same
    result regardless of id. `fit_options` are passed to `QualityClassifier.fit`.
    """
    score = QualityClassifier.fit(docs, **fit_options).score(F.col("text"))
    return docs.select(
        "doc_id", score.alias("score"), (score >= min_score).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame, min_score: float = 0.5, **fit_options: int
) -> DataFrame:
    """Filter `docs` to the rows that `classify_quality` keeps, preserving all columns."""
    return docs.filter(
        QualityClassifier.fit(docs, **fit_options).score(F.col("text")) >= min_score
    )
