"""Product reports: category rankings, ABC classification and best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, lit, trunc, when

from tillhouse.functions.money import (
    to_cents,
    cents_to_currency,
    safe_divide,
    sum_or_zero,
)
from tillhouse.operators.ordered import running_totals
from tillhouse.operators.versions import top_n_per_key
from tillhouse.plans.sales import dated_orders, sales_lines, with_category
from tillhouse.plans.silver import open_silver

TOP_PRODUCTS = 10

# A product qualifies for a class if the cumulative revenue share of higher-ranked products is below this percentage.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

# This many counters bound the sketch's error per product to about 0.02% of all units, so the reporting
# threshold safely separates products with a share of 0.2% or more from those below 0.1%.
SKETCH_COUNTERS = 10_000
MIN_REPORTED_SHARE = 0.0015


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and quarter, breaking ties by units, then product_id."""
    silver = open_silver(spark, data_dir)
    quarterly_sales = (
        sales_lines(silver, dated_orders(silver))
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", trunc("purchase_date", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("units"),
            sum_or_zero(to_cents("price")).alias("price_cents"),
        )
    )
    group_cols = ["category", "quarter_start"]
    order_by = [desc("price_cents"), desc("units"), "product_id"]
    ranked = top_n_per_key(
        with_category(quarterly_sales, silver),
        group_cols,
        order_by,
        TOP_PRODUCTS,
        "position",
    )
    return ranked.select(
        *group_cols,
        "position",
        "product_id",
        "units",
        cents_to_currency("price_cents").alias("revenue"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue and classify them: A is the top 80% of revenue, B the next 15%, C the rest.

    Used to prioritize inventory management. A product that crosses a threshold is assigned to the
    higher class.
    """
    lines = sales_lines(open_silver(spark, data_dir)).filter("product_id IS NOT NULL")
    products = (
        lines.groupBy("product_id")
        .agg(F.sum(to_cents("price")).alias("price_cents"))
        .filter("price_cents > 0")
    )
    revenue = col("price_cents")
    cumulative_revenue = col("earned")
    total_revenue = col("earned_total")
    ranked = running_totals(
        products,
        [],
        [revenue.desc(), "product_id"],
        {"position": lit(1), "earned": revenue},
    )
    preceding_revenue_x100 = (cumulative_revenue - revenue) * 100
    abc_class = (
        when(preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        cents_to_currency(revenue).alias("revenue"),
        "position",
        safe_divide(cumulative_revenue, total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def approx_best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best sellers by units with a fixed-size top-k sketch instead of an exact count per product.

    Returns every product with at least 0.2% of all units and none below 0.1%. Items without a matching order are
    included.
    """
    items = (
        open_silver(spark, data_dir)
        .read("order_items")
        .filter("product_id IS NOT NULL")
    )
    top_k = round(2 / MIN_REPORTED_SHARE)
    sketch = items.selectExpr(
        f"approx_top_k(product_id, {top_k}, {SKETCH_COUNTERS}) AS frequent",
        "count(*) AS total_units",
    )
    estimates = sketch.select(
        inline("frequent").alias("product_id", "estimated_units"), "total_units"
    )
    return estimates.filter(
        col("estimated_units") >= col("total_units") * MIN_REPORTED_SHARE
    )
