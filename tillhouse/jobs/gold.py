"""Jobs that build Gold tables from raw exports. The metrics are defined in `tillhouse.plans.gold`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from tillhouse.deliveries import BATCHES, LIVE_BATCH_ID
from tillhouse.functions.money import to_cents, cents_to_currency, sum_or_zero
from tillhouse.operators.columns import with_labels, union_by_name
from tillhouse.operators.joins import null_safe_join
from tillhouse.plans import gold
from tillhouse.plans.incremental import LINE_SOURCES, refresh_summary
from tillhouse.plans.merge import merge_batch
from tillhouse.plans.sales import sales_lines, scored_lines
from tillhouse.plans.silver import open_bronze, open_silver, rebuild_silver
from tillhouse.session import run_in_parallel
from tillhouse.sources.lake import Lake, BatchFilteredSource
from tillhouse.sources.tables import Table

# The column summed to reconcile each Gold table. The first three totals should match, as should the last two.
CONTROL_COLUMNS = {
    "fact_order_items": "total_amount",
    "order_summary": "total_amount",
    "customer_metrics": "total_spent",
    "seller_performance": "total_revenue",
    "product_performance": "total_sales",
}


def gold_run_all(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the Silver facts, rebuild all five Gold tables, and return each table's row count and control total.

    The totals are used for reconciliation: a mismatch means that order lines were dropped or duplicated.
    """
    lake = Lake(spark, lake_dir)
    rebuild_silver(
        lake, open_bronze(spark, data_dir, audited=True), gold.FACT_SOURCES
    ).raise_on_failure()
    gold.rebuild_gold(lake).raise_on_failure()
    return compute_control_totals(lake)


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return the row count and control total of each stored Gold table."""

    def compute_table_totals(table_name: str, column: str) -> DataFrame:
        control_total = cents_to_currency(sum_or_zero(to_cents(column))).alias(
            "control_total"
        )
        return with_labels(
            lake.gold.read(table_name).agg(
                count("*").alias("row_count"), control_total
            ),
            table_name=table_name,
        )

    return union_by_name(
        compute_table_totals(table_name, column)
        for table_name, column in CONTROL_COLUMNS.items()
    )


def gold_fact_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the order item fact table, enriched with order, payment summary, review score and delivery metrics.

    All other Gold tables aggregate this one. Items without a matching order are excluded.
    """
    return (
        Lake(spark, lake_dir)
        .gold.table(gold.FACT_TABLE)
        .store(gold.fact_order_items(open_silver(spark, data_dir)))
    )


def gold_order_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the order summary table: item count, monetary totals, status and delivery time per order.

    total_amount excludes lines with a null price or freight, so it can be less than the sum of the other two
    totals.
    """
    return _build_summary_table(
        Lake(spark, lake_dir),
        "order_summary",
        sales_lines(open_silver(spark, data_dir)),
    )


def gold_customer_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the customer metrics table: orders, spend, last purchase and average review score per customer.

    Spend includes freight. Both averages are over order lines, and a missing review score is treated as 0.
    """
    return _build_summary_table(
        Lake(spark, lake_dir),
        "customer_metrics",
        scored_lines(open_silver(spark, data_dir)),
    )


def gold_seller_performance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the seller performance table: orders, revenue, average review score and on-time delivery per seller.

    Revenue excludes freight. The on-time rate is a percentage of all order lines, so undelivered lines count as
    not on time.
    """
    return _build_summary_table(
        Lake(spark, lake_dir),
        "seller_performance",
        scored_lines(open_silver(spark, data_dir)),
    )


def gold_product_performance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the product performance table: units, sales, average price and average review score per product.

    Every order line counts as one unit. Lines with an unparseable price are excluded from sales and average price.
    """
    return _build_summary_table(
        Lake(spark, lake_dir),
        "product_performance",
        scored_lines(open_silver(spark, data_dir)),
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build seller performance from the batches, apply live rows incrementally, and return the changed sellers.

    Only orders affected by live rows are reprocessed. Each seller is labelled 'added', 'removed' or 'changed',
    and is returned with its refreshed metrics and its previous revenue.
    """
    lake = Lake(spark, lake_dir)
    bronze = open_bronze(spark, data_dir, audited=True)
    table = lake.gold.table(gold.SELLER_PERFORMANCE.name)
    rebuild_silver(
        lake, BatchFilteredSource(bronze, BATCHES), LINE_SOURCES
    ).raise_on_failure()
    refresh_summary(lake, gold.SELLER_PERFORMANCE)
    previous_version = table.snapshot().number

    live_source = BatchFilteredSource(bronze, (LIVE_BATCH_ID,))
    run_in_parallel(
        spark,
        lambda name: merge_batch(lake, name, live_source.read(name)),
        LINE_SOURCES,
    )
    refresh_summary(lake, gold.SELLER_PERFORMANCE)
    return _get_sellers_changed_since(table, previous_version)


def _get_sellers_changed_since(table: Table, version: int) -> DataFrame:
    sellers = table.changes_between(version, table.snapshot().number).select(
        "seller_id"
    )
    for name, snapshot_df in (("before", table.read(version)), ("after", table.read())):
        metrics = snapshot_df.select(
            "seller_id", struct(*snapshot_df.drop("seller_id").columns).alias(name)
        )
        sellers = null_safe_join(sellers, metrics, ["seller_id"], "left")
    change_type = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .otherwise("changed")
    )
    return sellers.filter("NOT before <=> after").select(
        "seller_id",
        change_type.alias("change"),
        col("before.total_revenue").alias("revenue_before"),
        "after.*",
    )


def _build_summary_table(lake: Lake, table_name: str, lines: DataFrame) -> DataFrame:
    return lake.gold.table(table_name).store(gold.SUMMARIES[table_name](lines))
