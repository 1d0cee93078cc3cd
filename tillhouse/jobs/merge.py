"""CDC jobs that merge live rows into Silver and publish the changes for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.deliveries import BATCHES, MERGED_AT
from tillhouse.jobs.silver import read_business_view
from tillhouse.operators.rules import apply_rules
from tillhouse.plans.history import order_changes, status_periods
from tillhouse.plans.merge import MERGE_COUNTS, merge_live
from tillhouse.plans.runs import RunReport
from tillhouse.plans.silver import open_bronze, rebuild_silver
from tillhouse.settings import fact_names
from tillhouse.sources.lake import Lake, BatchFilteredSource


def cdc_run_all(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the four Silver fact tables from the batches, merge their live rows, and return merge counts per table.

    A target row counts as updated whenever a live row matches its key, even if no value changes.
    """
    lake = Lake(spark, lake_dir)
    report = _build_then_merge(lake, data_dir, fact_names(lake.specs))
    return report.counts_table(spark, MERGE_COUNTS)


def cdc_merge_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert live rows into Silver orders and return the merged table.

    An order's latest live row overwrites all columns, even with nulls or an earlier status. Rows are never deleted.
    """
    return _build_merged_table(spark, data_dir, lake_dir, "orders")


def cdc_merge_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert live rows into Silver order items, keyed on order and item number, and return the merged table.

    A live row replaces only the matching item. An unparseable amount overwrites a valid one.
    """
    return _build_merged_table(spark, data_dir, lake_dir, "order_items")


def cdc_merge_order_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert live rows into Silver payments. The merge key is not unique, so every matching row is updated."""
    return _build_merged_table(spark, data_dir, lake_dir, "order_payments")


def cdc_merge_order_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews from the live rows into Silver reviews and return the merged table.

    An edit overwrites the entire row, so it can clear a comment or reassign the review to another order.
    """
    return _build_merged_table(spark, data_dir, lake_dir, "order_reviews")


def cdc_create_missing_target(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge live rows into Silver payments, creating the target table if it does not exist.

    A new table contains only live rows, with their merge timestamp. If there are none, no table is created and the
    result is empty. An existing table is merged into as usual.
    """
    lake = Lake(spark, lake_dir)
    bronze = open_bronze(spark, data_dir, audited=True)
    table_name = "order_payments"
    merge_live(lake, bronze, [table_name]).raise_on_failure()
    if lake.silver.has(table_name):
        df = lake.silver.read(table_name)
    else:
        df = apply_rules(bronze.read(table_name), lake.specs[table_name].rules).limit(0)
    if MERGED_AT not in df.columns:
        df = df.withColumn(MERGED_AT, lit(None).cast("timestamp"))
    return df.select(*lake.specs[table_name].columns, "batch_id", MERGED_AT)


def cdc_change_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the order change feed from the live rows and write it to silver.order_change_feed.

    Downstream consumers can read it instead of diffing tables. Each order is classified as an insert, an update
    (listing the changed columns), or unchanged.
    """
    table = Lake(spark, lake_dir).silver.table("order_change_feed")
    return table.store(order_changes(open_bronze(spark, data_dir).read("orders")))


def order_status_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build each order's status history (SCD Type 2) and write it to silver.order_status_history.

    Silver keeps only an order's latest version; this table supports point-in-time status queries. A period is valid
    from the arrival of its first record until the arrival of the next period's first record.
    """
    table = Lake(spark, lake_dir).silver.table("order_status_history")
    return table.store(status_periods(open_bronze(spark, data_dir).read("orders")))


def _build_merged_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None, table_name: str
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    _build_then_merge(lake, data_dir, [table_name])
    return read_business_view(lake, table_name)


def _build_then_merge(
    lake: Lake, data_dir: str, table_names: Sequence[str]
) -> RunReport:
    bronze = open_bronze(lake.spark, data_dir, audited=True)
    rebuild_silver(
        lake, BatchFilteredSource(bronze, BATCHES), table_names
    ).raise_on_failure()
    return merge_live(lake, bronze, table_names).raise_on_failure()
