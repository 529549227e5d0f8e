"""Identity resolution: find customer IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.text import normalise, normalize_phone
from trastienda.operators.components import connected_components
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join, many_to_many_join
from trastienda.operators.similarity import find_similar_text_pairs
from trastienda.scratch import durable


def find_likely_duplicates(customers: DataFrame) -> DataFrame:
    """Return customer pairs with the same birth date and normalised names within two edits."""
    candidates = durable(
        customers.select(
            "customer_id", "email", "birth_date", normalise("full_name").alias("name")
        )
        .dropna(subset=["customer_id", "birth_date"])
        .filter("name <> ''")
    )
    # Compare distinct names once, then join the matching pairs back to their customers.
    exact_matches = (
        candidates.groupBy("birth_date", "name")
        .count()
        .filter("count > 1")
        .selectExpr("birth_date", "name AS text_a", "name AS text_b", "0 AS distance")
    )
    name_pairs = durable(
        union_by_name(
            [exact_matches, find_similar_text_pairs(candidates, ["birth_date"], "name")]
        )
    )

    def with_suffix(suffix: str) -> DataFrame:
        return candidates.toDF(
            f"id_{suffix}", f"email_{suffix}", "birth_date", f"text_{suffix}"
        )

    left_matches = many_to_many_join(
        with_suffix("a"), name_pairs, ["birth_date", "text_a"], ("id_a", "text_b")
    )
    return (
        many_to_many_join(
            with_suffix("b"), left_matches, ["birth_date", "text_b"], ("id_b", "id_a")
        )
        .filter("distance > 0 OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS customer_id_a",
            "greatest(id_a, id_b) AS customer_id_b",
            "birth_date",
            "distance",
            "email_a = email_b AS same_email",
        )
    )


def cluster_identities(records: DataFrame) -> DataFrame:
    """Cluster IDs in raw customer records that are transitively linked by email or phone number.

    Returns each `customer_id` with its cluster's minimum ID and size.
    """
    email = F.concat(F.lit("mailto:"), F.nullif(normalise("email"), F.lit("")))
    phone = F.concat(F.lit("tel:"), normalize_phone("phone"))
    valid_records = records.filter("customer_id IS NOT NULL")
    contacts = valid_records.select(
        "customer_id", F.explode(F.array(email, phone)).alias("contact")
    )
    # Linking each contact's customers to its minimum ID gives the same connected components as
    # linking every pair.
    shared_contacts = (
        contacts.dropna()
        .groupBy("contact")
        .agg(F.min("customer_id").alias("hub"), F.max("customer_id").alias("highest"))
        .filter("hub < highest")
    )
    edges = lookup_join(
        contacts.dropna(),
        shared_contacts,
        ["contact"],
        "inner",
        spread_by="customer_id",
    )
    components = durable(
        connected_components(edges.selectExpr("customer_id AS a", "hub AS b"))
    )

    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = lookup_join(
        components, clusters, ["component"], "inner", spread_by="node"
    )
    return (
        valid_records.select("customer_id")
        .distinct()
        .join(
            assignments.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr(
            "customer_id",
            "coalesce(cluster_id, customer_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
