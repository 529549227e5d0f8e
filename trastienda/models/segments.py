"""Segment customers by purchasing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar
from trastienda.reports.customers import compute_rfm_metrics
from trastienda.scratch import durable


def with_cluster(
    df: DataFrame, output_col: str, num_clusters: int, seed: int
) -> DataFrame:
    """Run k-means on `features` and add each row's zero-based cluster id as `output_col`."""
    # Spark's k-means fails unless there are at least two distinct points.
    if not df.selectExpr("min(xxhash64(features)) < max(xxhash64(features))").first()[
        0
    ]:
        return df.withColumn(output_col, F.lit(0))
    k_means = KMeans(
        k=num_clusters, seed=seed, tol=0.01, maxIter=15, predictionCol=output_col
    )
    return k_means.fit(df).transform(df)


def segment_customers(
    orders: DataFrame,
    num_segments: int = 5,
    seed: int = 1,
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> DataFrame:
    """Cluster buyers by recency, order count and sales with k-means.

    The features are log-transformed and standardised so that outliers such as trade accounts
    don't each get their own segment while all other customers share one.
    """
    rfm_df = durable(compute_rfm_metrics(orders, period))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", F.lit(0))
    feature_cols = ("recency_days", "total_orders", "total_sales")
    log_features = F.array(
        *(F.log1p(F.greatest(name, F.lit(0))) for name in feature_cols)
    )
    features_df = rfm_df.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    return with_cluster(scaled_df, "segment", num_segments, seed).select(
        *rfm_df.columns, "segment"
    )
