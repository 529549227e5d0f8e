"""Recommend products by collaborative filtering.

ALS matrix factorisation learns latent factors for each customer, and k-means groups these into a
few clusters. Products are ranked once per cluster, and each customer gets their cluster's top
products that they haven't reviewed. The cost scales with the number of reviews, avoiding both a
customer-product cross join and pairwise comparison of a customer's products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.times import timestamp_literal
from trastienda.models.segments import with_cluster
from trastienda.operators.dedup import top_n_per_key
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordered import sum_preceding
from trastienda.scratch import durable

# Explode candidate ranks in chunks to spread customers with many reviews across tasks.
_RANKS_PER_ROW = 10_000
# ALS solves each id in a single task, so a customer or product with more ratings gets several ids.
_RATINGS_PER_ID = 1_000_000


def recommend(
    reviews: DataFrame,
    cutoff: datetime,
    top_n: int = 10,
    num_clusters: int = 12,
    seed: int = 1,
    num_blocks: int = 4,
) -> DataFrame:
    """Recommend up to `top_n` unrated products to each customer with a 1-5 rating before `cutoff`.

    Results depend only on the reviews and these arguments, not on the session configuration.
    `num_blocks` sets the ALS parallelism; use about one block per five million ratings.
    """
    ratings = durable(
        reviews.filter("product_id IS NOT NULL AND rating BETWEEN 1 AND 5")
        .filter(F.col("review_date") < timestamp_literal(cutoff))
        .groupBy("customer_id", "product_id")
        # Any rated purchase counts as implicit feedback; a rating of 4 or more counts double.
        .agg(F.expr("IF(max(rating) >= 4, 2, 1) AS interest"))
    )
    if ratings.isEmpty():
        return ratings.selectExpr("customer_id", "1 AS list_rank", "product_id")
    clustered_df = durable(_with_user_cluster(ratings, num_clusters, seed, num_blocks))
    product_ranks = _rank_products_by_cluster(clustered_df, num_clusters)

    candidate_ranks = _get_candidate_ranks(clustered_df, top_n)
    candidates = lookup_join(
        candidate_ranks,
        product_ranks,
        ["taste", "place"],
        "inner",
        spread_by="customer_id",
    )
    unrated_df = candidates.join(ratings, ["customer_id", "product_id"], "left_anti")
    recommendations = top_n_per_key(
        unrated_df, ["customer_id"], ["place"], top_n, "list_rank"
    )
    return recommendations.select("customer_id", "list_rank", "product_id")


def _with_model_id(
    ratings: DataFrame, key: str, other_key: str, output_col: str
) -> DataFrame:
    """Add collision-free integer ALS ids for the values of `key`, from 0 in sort order."""
    id_counts = ratings.groupBy(key).agg(
        F.ceil(F.count("*") / _RATINGS_PER_ID).alias("parts")
    )
    id_offsets = sum_preceding(id_counts, [], [key], "parts", "first_id")
    model_id = F.col("first_id") + F.pmod(F.xxhash64(other_key), "parts")
    joined_df = lookup_join(ratings, id_offsets, [key], "inner", spread_by=other_key)
    return durable(
        joined_df.select(*ratings.columns, model_id.cast("int").alias(output_col))
    )


def _with_user_cluster(
    ratings: DataFrame, num_clusters: int, seed: int, num_blocks: int
) -> DataFrame:
    indexed_df = _with_model_id(ratings, "customer_id", "product_id", "user")
    indexed_df = _with_model_id(indexed_df, "product_id", "customer_id", "item")
    als_model = ALS(
        rank=8,
        maxIter=8,
        regParam=1.0,
        implicitPrefs=True,
        alpha=8.0,
        ratingCol="interest",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(indexed_df)
    user_factors = als_model.userFactors.select(
        F.col("id").alias("user"), array_to_vector("features").alias("factors")
    )
    normalized_df = Normalizer(inputCol="factors", outputCol="features").transform(
        user_factors
    )
    user_clusters = with_cluster(normalized_df, "taste", num_clusters, seed).select(
        "user", "taste"
    )
    return lookup_join(
        indexed_df, user_clusters, ["user"], "inner", spread_by="item"
    ).drop("user", "item")


def _rank_products_by_cluster(clustered_df: DataFrame, num_clusters: int) -> DataFrame:
    """Rank all products per cluster (zero-based `place`) by cluster, then overall, interest."""
    cluster_scores = clustered_df.groupBy("taste", "product_id").agg(
        F.expr("-sum(interest) AS group_order")
    )
    overall_scores = cluster_scores.groupBy("product_id").agg(
        F.sum("group_order").alias("overall_order")
    )
    scores_df = (
        overall_scores.withColumn("taste", F.explode(F.lit(list(range(num_clusters)))))
        .join(cluster_scores, ["taste", "product_id"], "left")
        .withColumns({"group_order": F.zeroifnull("group_order"), "one": F.lit(1)})
    )
    order_by = ["group_order", "overall_order", "product_id"]
    ranked_df = sum_preceding(scores_df, ["taste"], order_by, "one", "place")
    return ranked_df.select("taste", "place", "product_id")


def _get_candidate_ranks(clustered_df: DataFrame, top_n: int) -> DataFrame:
    """Generate enough cluster ranks per customer to leave `top_n` after removing rated products."""
    candidate_counts = clustered_df.groupBy("customer_id").agg(
        F.min("taste").alias("taste"), (F.count("*") + top_n).alias("depth")
    )
    rank_range = f"sequence(start, least(start + {_RANKS_PER_ROW}, depth) - 1)"
    return (
        candidate_counts.withColumn(
            "start", F.expr(f"explode(sequence(0, depth - 1, {_RANKS_PER_ROW}))")
        )
        .repartition("customer_id", "start")
        .selectExpr("customer_id", "taste", f"explode({rank_range}) AS place")
    )
