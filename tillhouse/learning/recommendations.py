"""Recommend new products by applying co-purchase association rules to each customer's purchase history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillhouse.learning import TRAINING_END
from tillhouse.operators.changes import repeat_rows
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.ids import pack_ids, unpack_ids
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordered import running_totals
from tillhouse.operators.overlap import find_overlapping_sets
from tillhouse.operators.versions import top_n_per_key
from tillhouse.plans.sales import dated_orders, sales_lines
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize
from tillhouse.sources.lake import TransformedSource, Lake

TOP_K = 10

# Association rule thresholds: minimum support (order count) and confidence (share of the antecedent's orders).
LEAST_SUPPORT, LEAST_CONFIDENCE = 2, 0.02

# Smoothing term added to the confidence denominator to down-weight chance co-occurrences of rare products.
PRIOR_ORDERS = 20


def product_recommendations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build gold.recommendations: ten unpurchased products for each customer who ordered before the training cutoff."""
    silver = TransformedSource(
        replace(open_silver(spark, data_dir), in_place=True), pack_ids
    )
    history = sales_lines(
        silver, dated_orders(silver).filter(col("purchase_timestamp") < TRAINING_END)
    )
    return Lake(spark, lake_dir).gold.table("recommendations").store(recommend(history))


def recommend(lines: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return the `top_k` unpurchased products for each customer in `lines`, with a 1-based position.

    A product's score is the total confidence of the rules from the customer's purchases to that product. Popularity
    breaks ties and best sellers pad the list, so it is short only if the customer has bought nearly every product.
    """
    lines = materialize(
        pack_ids(
            lines.select("customer_id", "order_id", "product_id").dropna()
        ).distinct()
    )
    # Use the popularity rank as the product key from here on, which also keeps the candidate rows narrow.
    products = materialize(_rank_best_sellers(lines))
    lines = materialize(
        skew_aware_join(lines, products, "product_id", "inner").drop("product_id")
    )
    # Give each customer a numeric surrogate key for the same reason.
    customers = materialize(
        lines.select("customer_id")
        .distinct()
        .withColumn("buyer", monotonically_increasing_id())
    )
    purchases = lines.select("customer_id", "product").distinct()
    purchases = materialize(
        skew_aware_join(purchases, customers, "customer_id", "inner").drop(
            "customer_id"
        )
    )

    # For a customer who bought n products, the first `top_k + n` best sellers include enough unpurchased ones.
    fallback_counts = purchases.groupBy("buyer").agg(
        (count("*") + top_k).alias("depth")
    )
    fallback_candidates = repeat_rows(fallback_counts, col("depth"), "product").drop(
        "depth"
    )
    rule_candidates = skew_aware_join(
        purchases, _mine_association_rules(lines, top_k), "product", "inner"
    )
    candidates = union_by_name(
        [
            rule_candidates.selectExpr("buyer", "suggestion AS product", "confidence"),
            fallback_candidates,
            purchases.withColumn("owned", lit(True)),
        ]
    )
    scores = candidates.groupBy("buyer", "product").agg(
        F.sum("confidence").alias("score"), count("owned").alias("owned")
    )
    sort_order = [desc_nulls_last("score"), "product"]
    top_products = top_n_per_key(
        scores.filter("owned = 0"), ["buyer"], sort_order, top_k, "position"
    )
    # Fallback ranks beyond the catalogue size sort last and are dropped by this inner join.
    top_products = skew_aware_join(top_products, products, "product", "inner")
    return unpack_ids(
        skew_aware_join(top_products, customers, "buyer", "inner").select(
            "customer_id", "position", "product_id"
        )
    )


def _rank_best_sellers(lines: DataFrame) -> DataFrame:
    """Return each packed product_id with its 1-based rank as `product`, by distinct buyers and then unpacked ID."""
    buyer_counts = lines.groupBy("product_id").agg(
        count_distinct("customer_id").alias("buyers")
    )
    ranked = running_totals(
        unpack_ids(buyer_counts),
        [],
        [desc("buyers"), "product_id"],
        {"product": lit(1)},
    )
    return pack_ids(ranked.select("product_id", "product"))


def _mine_association_rules(lines: DataFrame, top_k: int) -> DataFrame:
    """Return the `product` -> `suggestion` rules that meet the thresholds, with `confidence` in millionths.

    Support counts every order that contains both products.

    Equivalent products have identical rules, and a customer has bought either all of them or none. Only one
    representative per group is therefore paired, and its confidence is multiplied by the group size. Group members
    tie as consequents, so only the first `top_k` can be recommended.
    """
    product_groups = materialize(_group_equivalent_products(lines))
    representatives = product_groups.filter("product = first")
    product_orders = materialize(
        skew_aware_join(lines, representatives, "product", "left_semi")
        .select("product", "order_id")
        .distinct()
    )
    pairs = find_overlapping_sets(
        product_orders.toDF("set", "element"), lambda _: lit(LEAST_SUPPORT)
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, set_a, size_a, set_b, set_b, size_b, set_a) AS (product, size, first)",
        "shared",
    )
    # Cast to decimal so that scores do not depend on summation order.
    confidence = (col("shared") / (col("size") + PRIOR_ORDERS)).cast("decimal(7,6)")
    strong_rules = directed_pairs.withColumn("confidence", confidence).filter(
        col("confidence") >= LEAST_CONFIDENCE
    )
    weighted_rules = skew_aware_join(
        strong_rules, representatives.select("product", "twins"), "product", "inner"
    )
    consequents = top_n_per_key(
        product_groups, ["first"], ["product"], top_k, "place"
    ).selectExpr("first", "product AS suggestion")
    rules = skew_aware_join(weighted_rules, consequents, "first", "inner")
    return rules.selectExpr(
        "product", "suggestion", "bigint(confidence * 1000000) * twins AS confidence"
    )


def _group_equivalent_products(lines: DataFrame) -> DataFrame:
    """Return each `product` with its group's representative (`first`) and size including itself (`twins`).

    Products are equivalent if they have identical (customer_id, order_id) sets, compared by a 128-bit digest.
    """
    hashes = (
        bit_xor(xxhash64(lit(salt), "customer_id", "order_id")) for salt in range(2)
    )
    product_digests = materialize(
        lines.groupBy("product").agg(array(count("*"), *hashes).alias("digest"))
    )
    groups = product_digests.groupBy("digest").agg(
        F.min("product").alias("first"), count("*").alias("twins")
    )
    return skew_aware_join(product_digests, groups, "digest", "inner").drop("digest")
