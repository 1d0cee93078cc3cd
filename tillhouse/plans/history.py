"""Order change feed and status history, derived from the row images in Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, min_by, struct, when

from tillhouse.deliveries import LIVE_BATCH_ID, POSITION_COLUMNS
from tillhouse.marketplace import TABLES
from tillhouse.operators.columns import alias_columns
from tillhouse.operators.ordered import number_runs
from tillhouse.operators.rules import apply_rules
from tillhouse.operators.versions import latest


def order_changes(bronze_orders: DataFrame) -> DataFrame:
    """Classify each order with live rows as an insert, an update or unchanged, and list its changed columns.

    Row images are compared after cleaning, so the same timestamp in a different format is not a change.
    """
    spec = TABLES["orders"]
    value_columns = [name for name in spec.columns if name != "order_id"]
    cleaned_df = apply_rules(bronze_orders.filter("order_id IS NOT NULL"), spec.rules)
    is_live = col("batch_id") == LIVE_BATCH_ID
    new_df, old_df = (
        latest(cleaned_df.filter(condition), ["order_id"]).select(
            "order_id", struct(*value_columns).alias(name)
        )
        for name, condition in (("new", is_live), ("old", ~is_live))
    )
    is_existing = col("old").isNotNull()
    diff_exprs = [
        when(is_existing & ~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in value_columns
    ]
    changes_df = new_df.join(old_df, "order_id", "left").withColumn(
        "changed_columns", concat_ws(",", *diff_exprs)
    )
    change_type = (
        when(~is_existing, "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    statuses = {
        "old_status": col("old.order_status"),
        "new_status": col("new.order_status"),
    }
    return changes_df.select(
        "order_id",
        change_type.alias("change_type"),
        "changed_columns",
        *alias_columns(statuses),
    )


def status_periods(bronze_orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history: one row per order and run of consecutive row images with the same status."""
    images_df = bronze_orders.filter("order_id IS NOT NULL").select(
        "order_id", *POSITION_COLUMNS, "order_status", "arrived_at"
    )
    numbered_df = number_runs(
        images_df.distinct(),
        ["order_id"],
        POSITION_COLUMNS,
        "order_status",
        "period_no",
    )
    periods = numbered_df.groupBy("order_id", "period_no", "order_status").agg(
        count("*").alias("images"),
        min_by("arrived_at", struct(*POSITION_COLUMNS)).alias("valid_from"),
    )
    # Self-join to find the next period, because a window would sort all periods of an order in a single task.
    next_periods = periods.selectExpr(
        "order_id",
        "period_no - 1 AS period_no",
        "valid_from AS valid_to",
        "false AS is_current",
    )
    history_df = periods.join(next_periods, ["order_id", "period_no"], "left").fillna(
        {"is_current": True}
    )
    return history_df.withColumn("period_no", col("period_no").cast("int"))
