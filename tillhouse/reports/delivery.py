"""Delivery reports: fulfilment funnel, order backlog, lane performance and freight by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    percentile_approx,
    when,
)

from tillhouse.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    truncate_to_month,
    seconds_between,
)
from tillhouse.functions.geo import distance_km
from tillhouse.marketplace import ABANDONED_STATUSES
from tillhouse.operators.columns import alias_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordered import percentile_rank
from tillhouse.plans.sales import (
    dated_orders,
    order_facts,
    sales_lines,
    shipments,
    get_party_locations,
    with_details,
)
from tillhouse.plans.silver import open_silver

DISTANCE_BAND_KM = 250

# Stages after purchase, as (count column, mean duration column, source timestamp column).
FUNNEL_STAGES = (
    ("approved", "hours_to_approve", "order_approved_at"),
    ("shipped", "hours_to_ship", "order_delivered_carrier_date"),
    ("delivered", "hours_to_deliver", "order_delivered_customer_date"),
)

SERVICE_PERCENTILES = (50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def order_fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders per purchase month, with the mean duration of each stage.

    Stages are derived from timestamps, not order status. An order drops out of the funnel at the first timestamp
    that is null or earlier than the previous stage's.
    """
    orders = (
        open_silver(spark, data_dir)
        .read("orders")
        .dropna(subset=["order_id", "order_purchase_timestamp"])
    )
    counts = {"purchased": count("*")}
    durations = {}
    reached_stage = lit(True)
    prev_ts_col = "order_purchase_timestamp"
    for count_col, duration_col, ts_col in FUNNEL_STAGES:
        reached_stage = reached_stage & (col(ts_col) >= col(prev_ts_col))
        counts[count_col] = count_if(reached_stage)
        durations[duration_col] = (
            avg(when(reached_stage, micros_between(prev_ts_col, ts_col)))
            / MICROS_PER_HOUR
        )
        prev_ts_col = ts_col
    return orders.groupBy(
        truncate_to_month("order_purchase_timestamp").alias("purchase_month")
    ).agg(*alias_columns(counts | durations))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered orders per customer state for each day on which an order opens or closes.

    open_orders is the end-of-day backlog. Abandoned orders are excluded, and orders without a delivery timestamp
    remain open.
    """
    silver = open_silver(spark, data_dir)
    orders = dated_orders(silver).filter(
        ~col("order_status").isin(*ABANDONED_STATUSES).eqNullSafe(True)
    )
    closing_date = (
        "nvl2(delivered_date, greatest(to_date(delivered_date), purchase_date), NULL)"
    )
    events = with_details(orders, silver, "customer", "state").selectExpr(
        "customer_state",
        f"stack(2, purchase_date, 1, 0, {closing_date}, 0, 1) AS (backlog_date, opens, closes)",
    )
    daily_counts = (
        events.filter("backlog_date IS NOT NULL")
        .groupBy("customer_state", "backlog_date")
        .agg(F.sum("opens").alias("opened"), F.sum("closes").alias("closed"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("backlog_date")
    return daily_counts.withColumn(
        "open_orders", F.sum(col("opened") - col("closed")).over(state_window)
    )


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late shipment counts and exact delivery-time percentiles per lane (seller state to customer state).

    A shipment is one seller's items in one delivered order.
    """
    silver = open_silver(spark, data_dir)
    lane_cols = ("seller_state", "customer_state")
    orders = with_details(
        order_facts(silver).filter("delivery_days IS NOT NULL"),
        silver,
        "customer",
        "state",
    )
    delivered = shipments(
        silver,
        orders.select("order_id", "customer_state", "delivery_days", "delay_flag"),
    )
    histogram = (
        with_details(delivered, silver, "seller", "state")
        .groupBy(*lane_cols, "delivery_days")
        .agg(count("*").alias("count"), F.sum("delay_flag").alias("late"))
    )
    lane_window = Window.partitionBy(*lane_cols)
    delivery_days = col("delivery_days")
    cumulative_counts = histogram.withColumns(
        {
            "seen": F.sum("count").over(lane_window.orderBy(delivery_days)),
            "all": F.sum("count").over(lane_window),
        }
    )
    percentiles = {
        name: F.min(
            when(col("seen") >= percentile_rank(percent)(col("all")), delivery_days)
        )
        for name, percent in (("median_days", 50), ("p90_days", 90))
    }
    return cumulative_counts.groupBy(*lane_cols).agg(
        F.sum("count").alias("shipments"),
        F.sum("late").alias("late_shipments"),
        (F.sum(delivery_days * col("count")) / F.sum("count")).alias("avg_days"),
        *alias_columns(percentiles),
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 purchase-to-delivery time in seconds per customer state.

    Intended for service-level dashboards. A fixed-size sketch per state avoids a sort; order_count is exact.
    """
    silver = open_silver(spark, data_dir)
    orders = with_details(
        order_facts(silver).filter("delivery_days IS NOT NULL"),
        silver,
        "customer",
        "state",
    )
    estimates = percentile_approx(
        seconds_between("purchase_timestamp", "delivered_date"),
        [percent / 100 for percent in SERVICE_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    percentiles = {
        f"p{percent}_seconds": estimates[index]
        for index, percent in enumerate(SERVICE_PERCENTILES)
    }
    return orders.groupBy("customer_state").agg(
        count("*").alias("order_count"), *alias_columns(percentiles)
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean freight and delivery time per 250 km seller-to-customer distance band (null if unknown).

    Uses the great-circle distance between zip prefix centroids. Means are taken over order lines.
    """
    silver = open_silver(spark, data_dir)
    orders = skew_aware_join(
        order_facts(silver), get_party_locations(silver, "customer"), "customer_id"
    )
    lines = skew_aware_join(
        sales_lines(silver, orders), get_party_locations(silver, "seller"), "seller_id"
    )
    with_distance = lines.withColumn(
        "km", distance_km(col("seller_position"), col("customer_position"))
    )
    distance_band = (floor(col("km") / DISTANCE_BAND_KM) * DISTANCE_BAND_KM).cast("int")
    return with_distance.groupBy(distance_band.alias("band_km")).agg(
        count("*").alias("units"),
        avg("km").alias("avg_km"),
        avg("freight_value").alias("avg_freight"),
        avg("delivery_days").alias("avg_delivery_days"),
    )
