"""Seller reports: rolling performance scorecards and geographic coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, zeroifnull

from tillhouse.functions.money import cents_to_currency, safe_divide, sum_or_zero
from tillhouse.operators.columns import alias_columns
from tillhouse.operators.nearby import count_and_nearest
from tillhouse.plans.gold import SCORE_UNITS, score_units
from tillhouse.plans.sales import dated_orders, places, reviews_per_order, shipments
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize

SCORECARD_DAYS = 90
NEARBY_KM = 100


def seller_rolling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 90-day order count, revenue, late rate and mean review score per seller and day with sales.

    Orders are weighted equally regardless of line count; unscored and undelivered orders are excluded from the means.
    """
    silver = open_silver(spark, data_dir)
    orders = dated_orders(silver).select(
        "order_id", "purchase_date", "delay_flag", "on_time_flag"
    )
    seller_orders = shipments(
        silver, orders.join(reviews_per_order(silver), "order_id", "left")
    ).filter("seller_id IS NOT NULL")
    metrics = {
        "orders": count("*"),
        "price_cents": sum_or_zero("price_cents"),
        "late": F.sum("delay_flag"),
        "on_time": F.sum("on_time_flag"),
        "score_units": sum_or_zero(score_units()),
        "scored": count("review_score"),
    }
    seller_window = Window.partitionBy("seller_id").orderBy("day")

    def compute_rolling_sum(column: str) -> Column:
        # Subtracting two running sums is O(1) per row, whereas a sliding frame would re-aggregate all 90 days.
        expired_sum = F.sum(column).over(
            seller_window.rangeBetween(Window.unboundedPreceding, -SCORECARD_DAYS)
        )
        return F.sum(column).over(seller_window) - zeroifnull(expired_sum)

    daily_totals = (
        seller_orders.groupBy("seller_id", "purchase_date")
        .agg(*alias_columns(metrics))
        .withColumn("day", unix_date("purchase_date"))
    )
    return daily_totals.withColumns(
        {column: compute_rolling_sum(column) for column in metrics}
    ).select(
        "seller_id",
        "purchase_date",
        col("orders").alias("orders_90d"),
        cents_to_currency("price_cents").alias("revenue_90d"),
        safe_divide(col("late"), col("late") + col("on_time")).alias("late_share_90d"),
        (safe_divide(col("score_units"), col("scored")) / SCORE_UNITS).alias(
            "review_score_90d"
        ),
    )


def seller_coverage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller count within 100 km and the distance to the nearest seller for each geolocated zip prefix.

    A low count and a long distance indicate an underserved area. Sellers are located at the coordinates of their
    zip prefix.
    """
    silver = open_silver(spark, data_dir)
    zip_locations = materialize(
        places(silver).withColumnRenamed("zip_code_prefix", "id")
    )
    sellers = silver.read("sellers").filter("seller_id IS NOT NULL")
    sellers_per_zip = sellers.groupBy(col("seller_zip_code_prefix").alias("id")).agg(
        count("*").alias("weight")
    )
    coverage = count_and_nearest(
        zip_locations, zip_locations.join(sellers_per_zip, "id"), NEARBY_KM
    )
    return coverage.toDF("zip_code_prefix", "sellers_nearby", "nearest_km")
