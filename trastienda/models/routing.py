"""Classify support tickets by their text for routing."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.times import timestamp_literal
from trastienda.scratch import durable


def predict_categories(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled tickets created before `cutoff` and predict categories for the rest.

    Naive Bayes on hashed tokens from the full subject and description trains in one pass and is
    robust to mislabelled tickets. Predictions are null if the training set is empty.
    """
    text = F.lower(F.concat_ws(" ", "subject", "description"))
    is_training = F.col("category").isNotNull() & (
        F.col("created_at") < timestamp_literal(cutoff)
    )
    tokens_df = durable(
        tickets.select(
            "source_seq",
            "ticket_id",
            "category",
            F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\d]+)")).alias("words"),
            is_training.eqNullSafe(True).alias("teaches"),
        )
    )
    train_df = tokens_df.filter("teaches")
    inference_df = tokens_df.filter("NOT teaches")
    if train_df.isEmpty():
        predictions = inference_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
        stages = [
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=2**16, binary=True
            ),
            NaiveBayes(smoothing=0.01),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=indexer.labels,
            ),
        ]
        predictions = (
            Pipeline(stages=stages)
            .fit(indexer.transform(train_df))
            .transform(inference_df)
        )
    return predictions.select(
        "source_seq", "ticket_id", "category", "predicted_category"
    )
