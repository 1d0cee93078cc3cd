"""Data quality checks for orders: inconsistent timelines, status regressions and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.deliveries import ALL_BATCH_IDS, POSITION_COLUMNS
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.parsing import read_time
from tillhouse.marketplace import ORDER_STAGES
from tillhouse.operators.versions import get_earliest_records
from tillhouse.plans.silver import open_bronze, open_silver

# Maps each violation name to the SQL predicate that detects it.
TIMELINE_VIOLATIONS = {
    "no_purchase_time": "order_purchase_timestamp IS NULL",
    "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
    "carrier_before_approval": "order_delivered_carrier_date < order_approved_at",
    "delivered_before_carrier": "order_delivered_customer_date < order_delivered_carrier_date",
    "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
    "delivered_without_time": "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
}


def quality_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent timestamps or status, returning one row per order and violation.

    These orders produce negative or null durations in delivery metrics. Only the latest version of each order is
    checked.
    """
    orders = open_silver(spark, data_dir).read("orders").filter("order_id IS NOT NULL")
    violations = array(
        *(
            when(expr(condition), name)
            for name, condition in TIMELINE_VIOLATIONS.items()
        )
    )
    flagged = orders.select(
        "order_id", explode(violations).alias("violation"), "order_status", "batch_id"
    )
    return flagged.filter("violation IS NOT NULL")


def quality_status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose latest version is at an earlier lifecycle stage than a previous version.

    Silver keeps the last version to arrive, so a stale, late-arriving record makes a delivered order look open
    again. batch_id is the batch containing that record. Abandoning an order does not count as a regression.
    """
    order_versions = (
        open_bronze(spark, data_dir).read("orders").filter("order_id IS NOT NULL")
    )
    stages = lit(list(ORDER_STAGES))
    stage_index = array_position(stages, col("order_status")).cast("int")
    orders = order_versions.groupBy("order_id").agg(
        max_by(stage_index, struct(*POSITION_COLUMNS)).alias("current"),
        F.max(stage_index).alias("furthest"),
        F.max("batch_id").alias("batch_id"),
    )
    return orders.filter("0 < current AND current < furthest").select(
        "order_id",
        element_at(stages, col("current")).alias("order_status"),
        element_at(stages, col("furthest")).alias("furthest_status"),
        "batch_id",
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-seen order counts and purchase-to-arrival lag in days, by batch and purchase month.

    An order is late if it was purchased before an earlier batch had finished arriving.
    """
    order_versions = open_bronze(spark, data_dir).read("orders")
    batch_end_times = order_versions.groupBy(col("batch_id").alias("earlier")).agg(
        F.max("arrived_at").alias("ended")
    )
    cutoffs = (
        batch_end_times.withColumn("batch_id", explode(lit(list(ALL_BATCH_IDS))))
        .filter("earlier < batch_id")
        .groupBy("batch_id")
        .agg(F.max("ended").alias("deadline"))
    )
    first_versions = get_earliest_records(
        order_versions.filter("order_id IS NOT NULL"), ["order_id"]
    )
    first_versions = first_versions.withColumn(
        "purchased", read_time(col("order_purchase_timestamp"))
    )
    lag_days = datediff("arrived_at", "purchased")
    return (
        # Safe to broadcast: there is at most one cutoff per batch.
        first_versions.join(broadcast(cutoffs), "batch_id", "left")
        .groupBy("batch_id", truncate_to_month("purchased").alias("purchase_month"))
        .agg(
            count("*").alias("new_orders"),
            avg(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            count_if(col("purchased") < col("deadline")).alias("late_orders"),
        )
    )
