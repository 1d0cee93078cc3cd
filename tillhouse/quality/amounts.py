"""Data quality checks for amounts: layer and payment reconciliation, duplicate payments and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.deliveries import POSITION_COLUMNS
from tillhouse.functions.money import to_cents, cents_to_currency, sum_or_zero
from tillhouse.marketplace import ITEM_KEY, PAYMENT_KEY
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordered import values_at_ranks
from tillhouse.operators.versions import latest
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize

OUTLIER_FACTOR = 5
MIN_PRICES_FOR_MEDIAN = 5


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total Bronze item rows and prices by batch and outcome: copy, superseded, no_order or in_gold.

    Outcomes are derived from the differences between consecutive stages, which avoids ranking the rows of each key.
    """
    silver = open_silver(spark, data_dir)
    bronze_items = silver.bronze.read("order_items")
    item_versions = (
        silver.clean("order_items", bronze_items)
        .groupBy(*ITEM_KEY, *POSITION_COLUMNS, "price")
        .count()
    )
    known_orders = (
        silver.bronze.read("orders")
        .select("order_id", lit("in_gold").alias("fate"))
        .distinct()
    )
    latest_items = skew_aware_join(
        latest(item_versions, ITEM_KEY), known_orders, "order_id"
    ).fillna({"fate": "no_order"})
    count_deltas = union_by_name(
        [
            item_versions.selectExpr(
                "batch_id",
                "price",
                "stack(2, 'copy', count - 1, 'superseded', 1L) AS (fate, rows)",
            ),
            latest_items.selectExpr(
                "batch_id",
                "price",
                "stack(2, fate, 1L, 'superseded', -1L) AS (fate, rows)",
            ),
        ]
    )
    totals = count_deltas.groupBy("batch_id", "fate").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(when(col("price").isNull(), col("rows"))).alias("unpriced_rows"),
        cents_to_currency(sum_or_zero(to_cents("price") * col("rows"))).alias(
            "price_total"
        ),
    )
    return totals.filter("row_count > 0")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's billed amount against its deduplicated payments.

    The outcome is the first match among no_items, no_payment, incomplete (an amount is missing or unparseable),
    overpaid, underpaid and settled.
    """
    silver = open_silver(spark, data_dir)
    price = to_cents("price")
    freight = to_cents("freight_value")
    charges = silver.read("order_items").select(
        "order_id",
        lit(True).alias("is_item"),
        coalesce(price + freight, price, freight).alias("billed"),
        expr("price IS NULL OR freight_value IS NULL AS has_gap"),
    )
    payments = latest(silver.read("order_payments"), PAYMENT_KEY).select(
        "order_id",
        lit(False).alias("is_item"),
        to_cents("payment_value").alias("paid"),
        expr("payment_value IS NULL AS has_gap"),
    )
    difference = F.sum("paid") - F.sum("billed")
    outcome = (
        when(~bool_or("is_item"), "no_items")
        .when(bool_and("is_item"), "no_payment")
        .when(bool_or("has_gap"), "incomplete")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("settled")
    )
    return (
        union_by_name([charges, payments])
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            cents_to_currency(F.sum("billed")).alias("billed"),
            cents_to_currency(F.sum("paid")).alias("paid"),
            cents_to_currency(difference).alias("difference"),
            outcome.alias("outcome"),
        )
    )


def repeated_payment_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose Gold payment_value counts a re-sent or corrected payment more than once.

    Silver keeps every payment row and Gold sums them all, giving `reported`. `paid` includes only the latest
    version of each payment, and `overcount` is the difference. Orders without sales lines are not in Gold.
    """
    silver = open_silver(spark, data_dir)
    payment_versions = silver.read("order_payments").filter("order_id IS NOT NULL")
    amount_cents = zeroifnull(to_cents("payment_value"))
    payments = payment_versions.groupBy(*PAYMENT_KEY).agg(
        (F.count("*") - 1).alias("surplus_rows"),
        F.sum(amount_cents).alias("reported"),
        max_by(amount_cents, struct(*POSITION_COLUMNS)).alias("paid"),
    )
    order_totals = payments.groupBy("order_id").agg(
        F.sum("surplus_rows").alias("surplus_rows"),
        cents_to_currency(F.sum("reported")).alias("reported"),
        cents_to_currency(F.sum("paid")).alias("paid"),
        cents_to_currency(F.sum("reported") - F.sum("paid")).alias("overcount"),
    )
    overcounted = order_totals.filter("surplus_rows > 0")
    for name in ("orders", "order_items"):
        overcounted = overcounted.join(
            silver.read(name).select("order_id").distinct(), "order_id", "left_semi"
        )
    return overcounted


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items priced above five times or below one fifth of their product's exact median price.

    This catches errors such as misplaced decimal points before they distort revenue. Only products with at least
    five priced items and a positive median are checked; their zero and negative prices are flagged as 'low'.
    """
    items = open_silver(spark, data_dir).read("order_items")
    priced_items = materialize(
        items.select(*ITEM_KEY, "product_id", "price").dropna(
            subset=["product_id", "price"]
        )
    )
    median_ranks = {
        "lower": lambda count: when(count >= MIN_PRICES_FOR_MEDIAN, ceil(count / 2)),
        "upper": lambda count: floor(count / 2) + 1,
    }
    # Twice the median is an integer number of cents, which keeps the comparisons exact.
    medians = values_at_ranks(
        priced_items, ["product_id"], "price", median_ranks
    ).select(
        "product_id", (to_cents("lower") + to_cents("upper")).alias("twice_median")
    )
    twice_price = to_cents("price") * 2
    twice_median = col("twice_median")
    direction = when(twice_price > twice_median * OUTLIER_FACTOR, "high").when(
        twice_price * OUTLIER_FACTOR < twice_median, "low"
    )
    flagged = skew_aware_join(
        priced_items, medians.filter(twice_median > 0), "product_id", "inner"
    ).select(
        *priced_items.columns,
        (cents_to_currency(twice_median) / 2).alias("median_price"),
        direction.alias("direction"),
    )
    return flagged.filter("direction IS NOT NULL")
