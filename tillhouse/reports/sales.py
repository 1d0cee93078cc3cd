"""Sales reports by period, category and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    grouping,
    least,
    lit,
    to_date,
    unix_date,
    when,
)

from tillhouse.functions.dates import to_month_index, truncate_to_month
from tillhouse.functions.money import (
    to_cents,
    cents_to_currency,
    safe_divide,
    sum_or_zero,
)
from tillhouse.marketplace import PAYMENT_KEY
from tillhouse.operators.columns import alias_columns, union_by_name
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.versions import latest, get_latest_per_batch
from tillhouse.plans.sales import (
    dated_orders,
    order_facts,
    order_totals,
    sales_lines,
    with_category,
    with_details,
)
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake, TableSource

CITY_COLUMNS = ("customer_state", "customer_city")

STAR_COLUMNS = (
    "order_id",
    "order_item_id",
    "purchase_date",
    "order_status",
    "product_id",
    "category",
    "customer_id",
    "customer_city",
    "customer_state",
    "seller_id",
    "seller_city",
    "seller_state",
    "price",
    "freight_value",
)


def sales_star_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Denormalize order lines with category, customer location and seller location into gold.sales_star.

    Dashboards can query it without joins. Lines with no matching product, customer or seller are retained.
    """
    silver = open_silver(spark, data_dir)
    orders = order_facts(silver).withColumn(
        "purchase_date", to_date("purchase_timestamp")
    )
    lines = sales_lines(
        silver, with_details(orders, silver, "customer", "city", "state")
    )
    denormalized = with_details(
        with_category(lines, silver), silver, "seller", "city", "state"
    )
    # Sorting within partitions needs no shuffle, and lets narrow date filters skip most Parquet pages.
    sorted_lines = denormalized.select(*STAR_COLUMNS).sortWithinPartitions(
        "purchase_date"
    )
    return Lake(spark, lake_dir).gold.table("sales_star").store(sorted_lines)


def daily_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, customers, units, revenue and freight, plus rolling seven-day and cumulative revenue.

    The rolling window covers seven calendar days ending on the row's purchase date. Days without sales are omitted.
    """
    silver = open_silver(spark, data_dir)
    daily_sales = (
        order_totals(silver)
        .join(dated_orders(silver), "order_id")
        .groupBy("purchase_date")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("units").alias("units"),
            sum_or_zero("price_cents").alias("price_cents"),
            sum_or_zero("freight_cents").alias("freight_cents"),
        )
    )
    date_window = Window.orderBy(unix_date("purchase_date"))
    metrics = {
        "revenue": cents_to_currency("price_cents"),
        "freight": cents_to_currency("freight_cents"),
        "revenue_per_order": cents_to_currency("price_cents") / col("order_count"),
        "revenue_7d": cents_to_currency(
            F.sum("price_cents").over(date_window.rangeBetween(-6, 0))
        ),
        "revenue_to_date": cents_to_currency(F.sum("price_cents").over(date_window)),
    }
    return daily_sales.select(
        "purchase_date",
        "order_count",
        "customer_count",
        "units",
        *alias_columns(metrics),
    )


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly revenue, revenue share, and month-over-month and year-over-year growth.

    Growth compares against the previous calendar month and the same month of the previous year; it is null if the
    comparison month had no revenue.
    """
    silver = open_silver(spark, data_dir)
    monthly_sales = (
        with_category(sales_lines(silver, dated_orders(silver)), silver)
        .groupBy("category", truncate_to_month("purchase_date").alias("purchase_month"))
        .agg(
            count("*").alias("units"),
            sum_or_zero(to_cents("price")).alias("price_cents"),
        )
    )
    revenue = col("price_cents")
    category_window = Window.partitionBy("category").orderBy(
        to_month_index("purchase_month")
    )

    def compute_growth(lag_months: int) -> Column:
        return (
            safe_divide(
                revenue,
                F.sum(revenue).over(
                    category_window.rangeBetween(-lag_months, -lag_months)
                ),
            )
            - 1
        )

    metrics = {
        "revenue": cents_to_currency(revenue),
        "month_share": safe_divide(
            revenue, F.sum(revenue).over(Window.partitionBy("purchase_month"))
        ),
        "growth_month": compute_growth(1),
        "growth_year": compute_growth(12),
    }
    return monthly_sales.select(
        "category", "purchase_month", "units", *alias_columns(metrics)
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit and revenue deltas per purchase month and batch, and the restated revenue after each batch.

    Measures how late-arriving orders and corrections change months that were already reported. Instead of
    rebuilding a snapshot per batch, each version of an order line is added in the batch where it becomes valid
    and reversed in the batch where its item or order is superseded.
    """
    silver = open_silver(spark, data_dir)

    def read_versions(name: str) -> DataFrame:
        return get_latest_per_batch(
            silver.clean(name, silver.bronze.read(name)), silver.specs[name].dedup_keys
        )

    orders = read_versions("orders").select(
        "order_id",
        truncate_to_month("order_purchase_timestamp").alias("purchase_month"),
        col("batch_id").alias("order_since"),
        col("replaced_by").alias("order_until"),
    )
    validity_intervals = (
        skew_aware_join(
            read_versions("order_items"),
            orders.filter("purchase_month IS NOT NULL"),
            "order_id",
            "inner",
        )
        .withColumns(
            {
                "since": greatest("batch_id", "order_since"),
                "until": least("replaced_by", "order_until"),
            }
        )
        .filter("until IS NULL OR since < until")
        .groupBy("purchase_month", "since", "until")
        .agg(count("*").alias("units"), sum_or_zero(to_cents("price")).alias("amount"))
    )
    deltas = (
        validity_intervals.selectExpr(
            "*", "stack(2, since, 1, until, -1) AS (batch_id, sign)"
        )
        .filter("batch_id IS NOT NULL")
        .groupBy("purchase_month", "batch_id")
        .agg(
            expr("sum(sign * units) AS units_change"),
            expr("sum(sign * amount) AS cents_change"),
        )
        .filter("units_change <> 0 OR cents_change <> 0")
    )
    cumulative_window = Window.partitionBy("purchase_month").orderBy("batch_id")
    return deltas.select(
        "purchase_month",
        "batch_id",
        "units_change",
        cents_to_currency("cents_change").alias("revenue_change"),
        cents_to_currency(F.sum("cents_change").over(cumulative_window)).alias(
            "revenue"
        ),
    )


def regional_sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer city, with state subtotals and a grand total; `level` gives each row's grain.

    Customers with an unknown location are grouped separately. A seller can serve many cities, so seller counts are
    not additive.
    """
    city_rows = _city_totals_and_sellers(open_silver(spark, data_dir))
    metrics = {
        "order_count": sum_or_zero("orders"),
        "customer_count": sum_or_zero("customers"),
        "seller_count": count_distinct("seller_id"),
        "units": sum_or_zero("units"),
        "revenue": cents_to_currency(sum_or_zero("price_cents")),
    }
    level = when(grouping("customer_city") == 0, "city").otherwise("state")
    subtotals = city_rows.groupingSets(
        [CITY_COLUMNS, ["customer_state"]], *CITY_COLUMNS
    ).agg(level.alias("level"), *alias_columns(metrics))
    # Aggregate separately, because a grouping set would produce no grand total row for empty input.
    grand_total = city_rows.agg(lit("all").alias("level"), *alias_columns(metrics))
    return union_by_name([subtotals, grand_total]).select(
        "level", *CITY_COLUMNS, *metrics
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value, share and mean installments of deduplicated payments per type and purchase month.

    Payments whose order is missing or has no purchase timestamp are excluded.
    """
    silver = open_silver(spark, data_dir)
    payments = skew_aware_join(
        latest(silver.read("order_payments"), PAYMENT_KEY),
        dated_orders(silver),
        "order_id",
        "inner",
    )
    payment_mix = payments.groupBy(
        truncate_to_month("purchase_date").alias("purchase_month"), "payment_type"
    ).agg(
        count("*").alias("payment_count"),
        count_distinct("order_id").alias("order_count"),
        sum_or_zero(to_cents("payment_value")).alias("paid_cents"),
        avg("payment_installments").alias("avg_installments"),
    )
    month_total = F.sum("paid_cents").over(Window.partitionBy("purchase_month"))
    return payment_mix.select(
        "purchase_month",
        "payment_type",
        "payment_count",
        "order_count",
        cents_to_currency("paid_cents").alias("paid"),
        safe_divide(col("paid_cents"), month_total).alias("month_share"),
        "avg_installments",
    )


def _city_totals_and_sellers(silver: TableSource) -> DataFrame:
    """Return one row of totals per city, plus one row without totals per distinct (city, seller_id) pair.

    Each order has one customer and each customer one city, so totals are additive across cities. Seller counts are not.
    """
    lines = sales_lines(
        silver, with_details(order_facts(silver), silver, "customer", "city", "state")
    )
    order_keys = (*CITY_COLUMNS, "customer_id", "order_id")
    seller_keys = (*CITY_COLUMNS, "seller_id")
    subtotals = materialize(
        lines.groupingSets([order_keys, seller_keys], *order_keys, "seller_id").agg(
            (grouping("order_id") == 0).alias("is_order"),
            count("*").alias("units"),
            F.sum(to_cents("price")).alias("price_cents"),
        )
    )
    metrics = {
        "orders": count("*"),
        "customers": count_distinct("customer_id"),
        "units": F.sum("units"),
        "price_cents": F.sum("price_cents"),
    }
    city_totals = (
        subtotals.filter("is_order").groupBy(*CITY_COLUMNS).agg(*alias_columns(metrics))
    )
    return union_by_name(
        [city_totals, subtotals.filter("NOT is_order").select(*seller_keys)]
    )
