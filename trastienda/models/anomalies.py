"""Score payment anomalies against each payer's payment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.operators.dedup import first_per_key
from trastienda.operators.joins import lookup_join
from trastienda.scratch import durable
from trastienda.warehouse.cleaning import clean_payments

_OUTPUT_COLUMNS = (
    "source_seq",
    "payment_id",
    "order_id AS transaction_id",
    "payer_email",
    "total_amount AS amount",
    "currency",
    "order_date AS payment_date",
    "payment_method",
)
_FEATURE_COLUMNS = ("money", "day_part", "payment_method")
_HOURS_PER_DAY_PART = 4


def score_payment_anomalies(
    records: DataFrame, prior_weight: float = 5.0, anomaly_threshold: float = 12.0
) -> DataFrame:
    """Return one row per payment record, with scores for its amount, time of day and method.

    Scores are surprisals in nats and sum to `anomaly_score`: one extra point means a payment is
    e times less likely. The baseline is the payer's other payments, smoothed with a global prior
    worth `prior_weight` payments. Payments without a payer email use only the prior.
    A score is null when its input is missing, such as the time of day of a date-only value.
    Payments are deduplicated before scoring so that duplicates cannot lower their own score.
    """
    features_df = _extract_features(clean_payments(records))
    deduped_df = durable(
        first_per_key(features_df, ["identity"], ["source_seq"]).drop("payment")
    )
    payments = _with_payer_stats(_with_global_stats(deduped_df))
    scores = {
        "amount": _amount_surprisal(prior_weight),
        "time": _categorical_surprisal("day_part", prior_weight),
        "method": _categorical_surprisal("payment_method", prior_weight),
    }
    score_cols = [score.alias(f"{name}_score") for name, score in scores.items()]
    payment_scores = payments.select("identity", *score_cols)
    joined_df = lookup_join(
        features_df, payment_scores, ["identity"], "inner", spread_by="source_seq"
    )
    scored_df = joined_df.select("payment.*", *payment_scores.columns[1:])
    total_score = sum(F.zeroifnull(f"{name}_score") for name in scores)
    factors = (
        F.expr(f"struct({name}_score AS score, '{name}' AS name)") for name in scores
    )
    return scored_df.withColumns(
        {
            "anomaly_score": total_score,
            "main_factor": F.when(total_score > 0, F.greatest(*factors)["name"]),
            "is_anomaly": total_score >= anomaly_threshold,
        }
    )


def _extract_features(cleaned_df: DataFrame) -> DataFrame:
    """Extract each record's features and an `identity` hash shared by resends and refund notices."""
    day_part = f"hour(order_date) DIV {_HOURS_PER_DAY_PART}"
    return durable(
        cleaned_df.selectExpr(
            f"struct({', '.join(_OUTPUT_COLUMNS)}) AS payment",
            f"unhex(md5(to_json(struct({', '.join(_OUTPUT_COLUMNS[1:])})))) AS identity",
            "source_seq",
            "nullif(payer_email, '') AS payer",
            # asinh scales like a logarithm but is also defined for refunds and zero amounts.
            "asinh(total_amount) AS size",
            "coalesce(upper(currency), 'unknown') AS money",
            f"IF(contains(payment_date, ':'), {day_part}, NULL) AS day_part",
            "payment_method",
        )
    )


def _with_global_stats(payments: DataFrame) -> DataFrame:
    """Add the global share of each payment's day part and method, and its amount's z-score."""
    non_null_counts = payments.selectExpr(
        *(f"count({feature}) AS {feature}" for feature in _FEATURE_COLUMNS)
    ).first()
    aggs_by_feature = {
        "money": [
            F.avg("size").alias("usual_size"),
            F.stddev_pop("size").alias("spread"),
        ]
    }
    for feature in ("day_part", "payment_method"):
        aggs_by_feature[feature] = [
            F.try_divide(F.count("*"), F.lit(non_null_counts[feature])).alias(
                f"{feature}_share"
            )
        ]

    enriched_df = payments
    for feature, aggs in aggs_by_feature.items():
        stats_df = durable(payments.groupBy(feature).agg(*aggs))
        enriched_df = lookup_join(
            enriched_df, stats_df, [feature], "left", spread_by="source_seq"
        )
    return enriched_df.withColumn(
        "z", F.expr("(size - usual_size) / greatest(spread, 0.01)")
    )


def _with_payer_stats(payments: DataFrame) -> DataFrame:
    """Add counts and sums over all of the payer's payments, including the current one."""
    payments = payments.withColumn("habit", F.struct(*_FEATURE_COLUMNS))
    stats_df = (
        payments.filter("payer IS NOT NULL")
        .groupBy("payer", "habit")
        .agg(
            F.count("z").alias("amounts"),
            F.sum("z").alias("z_sum"),
            F.expr("sum(z * z) AS z_squares"),
            F.count("day_part").alias("day_part"),
            F.count("payment_method").alias("payment_method"),
        )
    )

    # Window partitions stay small: one row per distinct feature combination, not per payment.
    def sum_over_payer(column: str, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy("payer", *partition_cols))

    moments = ("amounts", "z_sum", "z_squares")
    stat_cols = [sum_over_payer(name, "habit.money").alias(name) for name in moments]
    for feature in ("day_part", "payment_method"):
        stat_cols.append(sum_over_payer(feature).alias(f"{feature}_known"))
        stat_cols.append(
            sum_over_payer(feature, f"habit.{feature}").alias(f"{feature}_alike")
        )
    profiles = stats_df.repartition("payer").select("payer", "habit", *stat_cols)
    return lookup_join(
        payments, profiles, ["payer", "habit"], "left", spread_by="source_seq"
    )


def _amount_surprisal(prior_weight: float) -> Column:
    # Amounts are z-scores, so the global prior has mean 0 and variance 1.
    effective_count = F.expr("zeroifnull(amounts - 1)") + prior_weight
    mean = F.expr("zeroifnull(z_sum - z)") / effective_count
    variance = (
        F.expr("zeroifnull(z_squares - z * z)") + prior_weight
    ) / effective_count - mean**2
    return F.try_divide((F.col("z") - mean) ** 2, 2 * variance)


def _categorical_surprisal(feature: str, prior_weight: float) -> Column:
    smoothed_count = F.expr(f"zeroifnull({feature}_alike - 1)") + prior_weight * F.col(
        f"{feature}_share"
    )
    return F.log(
        (F.expr(f"zeroifnull({feature}_known - 1)") + prior_weight) / smoothed_count
    )
