"""Sales lines: order items enriched with order attributes. These are the basis for Gold and all reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, to_date

from tillhouse.functions.geo import position
from tillhouse.functions.money import to_cents, cents_to_currency
from tillhouse.marketplace import UNKNOWN
from tillhouse.operators.columns import alias_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.lake import TableSource

ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)


def order_facts(silver: TableSource) -> DataFrame:
    """Return one row per order with its delivery measures.

    Delivery days are calendar days. An order with no actual or no estimated delivery date is neither late nor
    on time: both flags are 0.
    """
    purchased_at = col("order_purchase_timestamp")
    delivered_at = col("order_delivered_customer_date")
    is_late = delivered_at > col("order_estimated_delivery_date")
    measures = {
        "purchase_timestamp": purchased_at,
        "delivered_date": delivered_at,
        "delivery_days": datediff(delivered_at, purchased_at),
        "delay_flag": is_late.eqNullSafe(True).cast("int"),
        "on_time_flag": is_late.eqNullSafe(False).cast("int"),
    }
    orders = silver.read("orders").filter("order_id IS NOT NULL")
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_estimated_delivery_date",
        *alias_columns(measures),
    )


def dated_orders(silver: TableSource) -> DataFrame:
    """Return the `order_facts` rows that have a purchase timestamp, adding a purchase_date column."""
    orders = order_facts(silver).filter("purchase_timestamp IS NOT NULL")
    return orders.withColumn("purchase_date", to_date("purchase_timestamp"))


def payments_per_order(silver: TableSource) -> DataFrame:
    """Return each order's total payment, alphabetically last payment type and mean number of installments."""
    measures = {
        "payment_value": cents_to_currency(F.sum(to_cents("payment_value"))),
        "payment_type": F.max("payment_type"),
        "avg_installments": avg("payment_installments"),
    }
    return (
        silver.read("order_payments")
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*alias_columns(measures))
    )


def reviews_per_order(silver: TableSource) -> DataFrame:
    """Return each reviewed order's mean score, or null if all of its scores are null."""
    reviews = silver.read("order_reviews").filter("order_id IS NOT NULL")
    return reviews.groupBy("order_id").agg(avg("review_score").alias("review_score"))


def sales_lines(silver: TableSource, orders: DataFrame | None = None) -> DataFrame:
    """Inner join order items to `orders` (default: `order_facts`), dropping items with no matching order.

    Join any order-level attributes to `orders` first, where the join key is unique, so that the much larger
    items table is joined only once.
    """
    items = silver.read("order_items").select(*ITEM_COLUMNS)
    lines = skew_aware_join(
        items, order_facts(silver) if orders is None else orders, "order_id", "inner"
    )
    return lines.withColumn("total_amount", col("price") + col("freight_value"))


def scored_lines(silver: TableSource, orders: DataFrame | None = None) -> DataFrame:
    """Return `sales_lines` with the order's mean review score. Missing scores count as 0, even in downstream means."""
    orders = order_facts(silver) if orders is None else orders
    return sales_lines(
        silver,
        orders.join(reviews_per_order(silver), "order_id", "left").fillna(
            {"review_score": 0}
        ),
    )


def order_totals(silver: TableSource) -> DataFrame:
    """Aggregate items by order_id into a unit count and price, freight and total amounts in cents.

    Order-level reports join this instead of the items, which reduces the shuffle and avoids skew from large orders.
    """
    return silver.read("order_items").groupBy("order_id").agg(*_item_totals())


def shipments(silver: TableSource, orders: DataFrame) -> DataFrame:
    """Return one row per order and seller with the order's columns, seller_id and the same totals as `order_totals`.

    Every column of `orders` becomes a grouping key, so select only the required columns first.
    """
    return (
        sales_lines(silver, orders)
        .groupBy(*orders.columns, "seller_id")
        .agg(*_item_totals())
    )


def with_category(df: DataFrame, silver: TableSource) -> DataFrame:
    """Add the English category name for each row's product_id, defaulting to 'unknown' for unmatched products."""
    products = silver.read("products").selectExpr(
        "product_id", "product_category_name_english AS category"
    )
    return skew_aware_join(df, products, "product_id").fillna({"category": UNKNOWN})


def with_details(
    df: DataFrame, silver: TableSource, party: str, *attributes: str
) -> DataFrame:
    """Add attributes such as 'city' or 'state' from the 'customer' or 'seller' dimension, null for unmatched rows."""
    dimension_df = silver.read(f"{party}s").select(
        *(f"{party}_{name}" for name in ("id", *attributes))
    )
    return skew_aware_join(df, dimension_df, f"{party}_id")


def places(silver: TableSource) -> DataFrame:
    """Return the zip code prefixes with valid mean coordinates, each with its `position`."""
    locations = silver.read("geolocation").select(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        position(col("geolocation_lat"), col("geolocation_lng")).alias("position"),
    )
    return locations.filter("zip_code_prefix IS NOT NULL AND position IS NOT NULL")


def get_party_locations(silver: TableSource, party: str) -> DataFrame:
    """Return each 'customer' or 'seller' with its state and the position of its zip code prefix, if available."""
    join_key = f"{party}_zip_code_prefix"
    dimension_df = silver.read(f"{party}s").select(
        f"{party}_id", f"{party}_state", join_key
    )
    return skew_aware_join(
        dimension_df, places(silver).toDF(join_key, f"{party}_position"), join_key
    ).drop(join_key)


def _item_totals() -> list[Column]:
    totals = {
        "units": count("*"),
        "price_cents": F.sum(to_cents("price")),
        "freight_cents": F.sum(to_cents("freight_value")),
        "amount_cents": F.sum(to_cents("price") + to_cents("freight_value")),
    }
    return alias_columns(totals)
