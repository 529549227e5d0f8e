"""Product rating, pricing and stock reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.numbers import MONEY_TOTAL_TYPE, mean, safe_divide
from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar, extract_date
from trastienda.operators.dedup import last_per_key
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import hot_keys, lookup_join
from trastienda.reports.inventory import latest_stock, sets_stock_level
from trastienda.scratch import durable

# Spark reuses the ratings shuffles within a single plan, but long plans are slow to optimise.
_ITERATIONS_PER_PLAN = 3


def _join_product_measures(
    products: DataFrame, measures: DataFrame, how: str
) -> DataFrame:
    """Join measures to products. A "full" join also keeps product ids missing from `products`."""
    valid_measures = measures.filter("product_id IS NOT NULL")
    return products.select("product_id", "product_name").join(
        valid_measures, "product_id", how
    )


def _aggregate_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_id").agg(
        F.count("*").alias("total_reviews"), mean("rating").alias("avg_rating")
    )


def reviews_by_product(
    products: DataFrame, reviews: DataFrame, how: str = "left"
) -> DataFrame:
    """Return the review count and average rating per product (0 and null if unreviewed)."""
    return _join_product_measures(products, _aggregate_reviews(reviews), how).fillna(
        {"total_reviews": 0}
    )


def competitors_by_product(
    products: DataFrame, snapshots: DataFrame, how: str = "left"
) -> DataFrame:
    """Compare our average price with each competitor's. Untracked products get one row of nulls."""
    avg_prices = snapshots.groupBy("product_id", "competitor_name").agg(
        mean("competitor_price").alias("avg_competitor_price"),
        mean("our_price").alias("avg_our_price"),
    )
    return _join_product_measures(products, avg_prices, how)


def inventory_by_product(
    products: DataFrame, adjustments: DataFrame, how: str = "left"
) -> DataFrame:
    """Return the net stock change and `latest_stock_level` per product.

    `latest_stock_level` is actually the highest level ever recorded; the name is kept because SQL
    users depend on it. See `build_scorecard` for the current level.
    """
    stock = adjustments.groupBy("product_id").agg(
        F.sum("quantity_change").alias("net_stock_change"),
        F.max("new_stock").alias("latest_stock_level"),
    )
    return _join_product_measures(products, stock, how)


def build_scorecard(
    reviews: DataFrame,
    snapshots: DataFrame,
    adjustments: DataFrame,
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> DataFrame:
    """Build one row per product with review metrics, price index, units sold and current stock."""
    has_both_prices = F.expr("our_price > 0 AND competitor_price > 0")
    pricing = snapshots.groupBy("product_id").agg(
        F.count_distinct("competitor_name").alias("competitors"),
        F.avg(
            F.when(has_both_prices, safe_divide("our_price", "competitor_price"))
        ).alias("price_index"),
    )
    stock = (
        adjustments.groupBy("product_id", "warehouse")
        .agg(
            F.expr(
                "-sum(quantity_change) FILTER (WHERE movement_type = 'sale') AS sold"
            ),
            latest_stock(among=sets_stock_level(period)).alias("level"),
        )
        .groupBy("product_id")
        .agg(F.sum("sold").alias("units_sold"), F.sum("level").alias("current_stock"))
    )
    measures = union_by_name([_aggregate_reviews(reviews), pricing, stock]).filter(
        "product_id IS NOT NULL"
    )
    agg_exprs = (F.max(name).alias(name) for name in measures.columns[1:])
    scorecard = measures.groupBy("product_id").agg(*agg_exprs)
    return scorecard.fillna({"total_reviews": 0, "competitors": 0})


def compute_price_position(
    snapshots: DataFrame, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Find each product's cheapest current offer among competitors that have it in stock.

    A competitor's current offer is its latest snapshot with a positive price within `period`.
    """
    priced_snapshots = snapshots.filter(
        period.contains("snapshot_date") & (F.col("competitor_price") > 0)
    )
    offer_keys = ["product_id", "competitor_name"]
    current_offers = last_per_key(
        priced_snapshots.dropna(subset=offer_keys),
        offer_keys,
        ["snapshot_date", "source_seq"],
    )
    offer = F.struct(
        F.col("competitor_name").alias("cheapest_competitor"),
        F.col("competitor_price").alias("lowest_price"),
        "our_price",
        extract_date("snapshot_date").alias("snapshot_day"),
    )
    cheapest_offer = F.min_by(offer, F.struct("competitor_price", "competitor_name"))
    return (
        current_offers.filter("stock")
        .groupBy("product_id")
        .agg(F.count("*").alias("offers"), cheapest_offer.alias("cheapest"))
        .select("product_id", "offers", "cheapest.*")
        .withColumn(
            "price_gap", F.expr("our_price - lowest_price").cast(MONEY_TOTAL_TYPE)
        )
    )


def compute_bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Compute product ratings adjusted for each customer's rating bias.

    Models a rating from 1 to 5 as the global mean plus a product effect plus a customer effect,
    fitted by alternating least squares, products first. `damping` shrinks effects based on few
    reviews towards zero, and is equivalent to adding that many neutral reviews.
    """
    ratings = durable(
        reviews.filter("product_id IS NOT NULL AND rating BETWEEN 1 AND 5")
        .groupBy("product_id", "customer_pk")
        .agg(
            F.count("*").alias("reviews"), F.sum("rating").cast("double").alias("stars")
        )
    )
    global_mean = (
        ratings.agg(safe_divide(F.sum("stars"), F.sum("reviews"))).first()[0] or 0.0
    )
    skewed_keys = {
        key: hot_keys(ratings, [key]) for key in ("product_id", "customer_pk")
    }
    effect_expr = F.expr(
        f"sum(stars - reviews * ({global_mean!r}D + effect)) / (sum(reviews) + {damping!r}D) AS effect"
    )

    def fit_effects(
        group_key: str, join_key: str, other_effects: DataFrame
    ) -> DataFrame:
        joined = lookup_join(
            ratings,
            other_effects,
            [join_key],
            "inner",
            group_key,
            skewed_keys[join_key],
        )
        return joined.groupBy(group_key).agg(effect_expr)

    product_effects = (
        ratings.withColumn("effect", F.lit(0.0)).groupBy("product_id").agg(effect_expr)
    )
    for iteration in range(1, iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            product_effects = durable(product_effects)
        product_effects = fit_effects(
            "product_id",
            "customer_pk",
            fit_effects("customer_pk", "product_id", product_effects),
        )

    unadjusted = ratings.groupBy("product_id").agg(
        F.sum("reviews").alias("total_reviews"),
        safe_divide(F.sum("stars"), F.sum("reviews")).alias("avg_rating"),
    )
    adjusted = product_effects.select(
        "product_id", (F.col("effect") + global_mean).alias("adjusted_rating")
    )
    return unadjusted.join(adjusted, "product_id")
