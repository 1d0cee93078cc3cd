"""Streaming alerts for missing events: orders that are not paid or delivered on time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROS_PER_HOUR, micros_between, seconds_between
from tillhouse.functions.parsing import read_amount
from tillhouse.marketplace import ABANDONED_STATUSES
from tillhouse.operators.changes import to_change_set
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import tiled_join, skew_aware_join
from tillhouse.operators.rules import apply_rules
from tillhouse.plans.upkeep import compact_if_needed
from tillhouse.session import run_in_parallel, temporary_copy
from tillhouse.sources.exports import Exports
from tillhouse.sources.lake import Lake
from tillhouse.streaming.latest import filter_newer_versions
from tillhouse.streaming.runner import (
    MicroBatch,
    union_streams,
    deduplicate_stream,
    separate,
    start,
)

TERMINAL_STATUSES = ("delivered", *ABANDONED_STATUSES)
ESTIMATED_DELIVERY_COLUMN = "order_estimated_delivery_date"
DEADLINE_COLUMNS = (
    "order_id",
    "order_status",
    ESTIMATED_DELIVERY_COLUMN,
    "order_delivered_customer_date",
)

# Bounds of the payment matching window, relative to the order record's arrival time.
EARLIEST_PAYMENT = -1 * MICROS_PER_HOUR
LATEST_PAYMENT = 48 * MICROS_PER_HOUR

ORDER_RECORD_KEY = ["order_batch", "order_line"]
MATCH_KEY = [*ORDER_RECORD_KEY, "payment_batch", "payment_line"]


def start_overdue_orders(
    lake: Lake, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep gold.overdue_orders: the orders that are undelivered although their promised date is past.

    Time is the latest arrival seen so far. So an order turns overdue through the rows of others, and a replay
    raises the same alerts as the first run. A micro-batch reads silver.open_orders, the orders that are still
    waiting for their delivery, and no others.
    """
    open_table = lake.silver.table("open_orders")
    overdue_table = lake.gold.table("overdue_orders")
    spec = lake.specs["orders"]
    streams = {
        "orders": apply_rules(orders, spec.rules).select(
            *DEADLINE_COLUMNS, *spec.position
        ),
        # Track the clock as the latest version of a single record, versioned by arrival time.
        "clock": orders.selectExpr(
            "'' AS batch_id", "unix_micros(arrived_at) AS line_no"
        ),
    }
    specs = {
        "orders": spec,
        "clock": replace(spec, merge_keys=("batch_id",), order_by=()),
    }

    def process_batch(batch: MicroBatch) -> None:
        with separate(lake, batch.rows) as updates:
            open_order_dfs = [open_orders(updates["orders"])]
            if open_table.exists():
                open_order_dfs.append(
                    open_table.read().join(updates["orders"], "order_id", "left_anti")
                )
            clock_micros = (
                updates["clock"]
                .agg(greatest(F.max("line_no"), lit(open_table.mark("clock"))))
                .first()[0]
            )
            open_table.replace(
                union_by_name(open_order_dfs), marks={"clock": clock_micros}
            )
        overdue_table.replace(
            overdue_orders(
                open_table.read(), timestamp_micros(lit(clock_micros).cast("bigint"))
            )
        )

    return start(
        lake,
        "overdue_orders",
        filter_newer_versions(streams, specs),
        process_batch,
        interval,
    )


def open_orders(orders: DataFrame) -> DataFrame:
    """Return the Silver orders that have an estimated delivery date and are neither delivered nor abandoned."""
    is_terminal = col("order_status").isin(*TERMINAL_STATUSES).eqNullSafe(True)
    open_df = orders.filter(
        col("order_delivered_customer_date").isNull() & ~is_terminal
    )
    return open_df.select("order_id", "order_status", ESTIMATED_DELIVERY_COLUMN).dropna(
        subset=["order_id", ESTIMATED_DELIVERY_COLUMN]
    )


def overdue_orders(open_df: DataFrame, now: Column) -> DataFrame:
    """Return the `open_orders` whose estimated delivery date is before `now`, adding days_overdue."""
    return open_df.filter(col(ESTIMATED_DELIVERY_COLUMN) < now).withColumn(
        "days_overdue", datediff(now, ESTIMATED_DELIVERY_COLUMN)
    )


def start_payment_matching(
    lake: Lake, orders: DataFrame, payments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep gold.order_payment_matches: each newly created order with its payments of the first 48 hours.

    An order without any is listed with null payment columns until one turns up. Spark's own outer join of two
    streams needs a watermark and would lose a payment that is delivered late, so the records seen so far are kept
    in two Silver tables, and each micro-batch is joined with those of them that are near it in time.
    """
    table = lake.gold.table("order_payment_matches")
    streams = {
        "created_orders": orders.filter(
            "order_id IS NOT NULL AND order_status = 'created'"
        ).selectExpr(
            "order_id",
            "batch_id AS order_batch",
            "line_no AS order_line",
            "arrived_at AS ordered_at",
        ),
        "payment_arrivals": payments.filter("order_id IS NOT NULL").selectExpr(
            "order_id",
            "batch_id AS payment_batch",
            "line_no AS payment_line",
            "arrived_at AS paid_at",
            "payment_value",
        ),
    }

    def write_matches(
        batch: MicroBatch, new_orders: DataFrame, new_payments: DataFrame
    ) -> None:
        if not table.exists():
            table.replace(
                _left_join_payments(new_orders, new_payments), marks=batch.marks
            )
        elif not batch.is_in(table):
            orders, payments = (lake.silver.read(name) for name in streams)
            arrivals = new_orders.select("order_id", "ordered_at").union(
                new_payments.select("order_id", "paid_at")
            )
            with (
                temporary_copy(
                    _get_candidate_records(orders, "ordered_at", arrivals)
                ) as orders,
                temporary_copy(
                    _get_candidate_records(payments, "paid_at", arrivals)
                ) as payments,
            ):
                table.apply(
                    _compute_match_changes(orders, payments, new_orders, new_payments),
                    MATCH_KEY,
                    marks=batch.marks,
                )
            compact_if_needed(table)

    def process_batch(batch: MicroBatch) -> None:
        with separate(lake, batch.rows) as new_dfs:
            write_matches(batch, new_dfs["created_orders"], new_dfs["payment_arrivals"])
            # Append to Silver last so that matching reads only earlier batches from it, even on replay.
            pending_tables = [
                name for name in new_dfs if not batch.is_in(lake.silver.table(name))
            ]
            run_in_parallel(
                lake.spark,
                lambda name: batch.append_once(lake.silver.table(name), new_dfs[name]),
                pending_tables,
            )

    return start(
        lake,
        "payment_matching",
        deduplicate_stream(union_streams(streams)),
        process_batch,
        interval,
    )


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join order records to the payment records that arrived within their matching window.

    Time is bucketed into window-sized slots that form part of the join key, so each record is compared with only
    two slots. All rows in a batch share one arrival time, so skewed order IDs are also spread across tasks.
    """
    matches = tiled_join(*_assign_time_slots(orders, payments), ["order_id", "slot"])
    return matches.filter(
        micros_between("ordered_at", "paid_at").between(
            EARLIEST_PAYMENT, LATEST_PAYMENT
        )
    ).select(
        "order_id",
        *MATCH_KEY,
        read_amount(col("payment_value")).alias("payment_value"),
        seconds_between("ordered_at", "paid_at").alias("wait_seconds"),
    )


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the orders stream to completion and return the overdue orders.

    days_overdue is the number of days from the estimated delivery date to the latest arrival date.
    """
    lake = Lake(spark, lake_dir)
    start_overdue_orders(
        lake, Exports(spark, data_dir).stream("orders")
    ).awaitTermination()
    return lake.gold.read("overdue_orders")


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return newly created orders with the payments received within 48 hours, including unpaid orders.

    A payment may also arrive up to an hour before its order. Records are deduplicated by batch and line number.
    """
    lake = Lake(spark, lake_dir)
    exports = Exports(spark, data_dir)
    start_payment_matching(
        lake, exports.stream("orders"), exports.stream("order_payments")
    ).awaitTermination()
    return lake.gold.read("order_payment_matches")


def _assign_time_slots(
    orders: DataFrame, payments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a time `slot` to each order record and explode each payment into every order slot it could match."""

    def to_slot(time_column: str, offset_micros: int = 0) -> Column:
        return floor(
            (unix_micros(time_column) + offset_micros)
            / (LATEST_PAYMENT - EARLIEST_PAYMENT)
        )

    order_slots = sequence(
        to_slot("paid_at", -LATEST_PAYMENT), to_slot("paid_at", -EARLIEST_PAYMENT)
    )
    return orders.withColumn("slot", to_slot("ordered_at")), payments.withColumn(
        "slot", explode(order_slots)
    )


def _get_candidate_records(
    stored_df: DataFrame, time_column: str, new_df: DataFrame
) -> DataFrame:
    """Return stored records for the orders in `new_df` (order_id, time), filtered by time range for file skipping."""
    min_micros, max_micros = new_df.agg(
        *(unix_micros(agg_fn(new_df.columns[1])) for agg_fn in (F.min, F.max))
    ).first()
    if min_micros is None:
        return stored_df.limit(0)
    window_micros = LATEST_PAYMENT - EARLIEST_PAYMENT
    in_range = col(time_column).between(
        *(
            timestamp_micros(lit(bound))
            for bound in (min_micros - window_micros, max_micros + window_micros)
        )
    )
    return skew_aware_join(
        stored_df.filter(in_range),
        new_df.select("order_id").distinct(),
        "order_id",
        "left_semi",
    )


def _find_unpaid_orders(orders: DataFrame, matches: DataFrame) -> DataFrame:
    return orders.select("order_id", *ORDER_RECORD_KEY).join(
        matches.select(*ORDER_RECORD_KEY).distinct(), ORDER_RECORD_KEY, "anti"
    )


def _left_join_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    matches = match_payments(orders, payments)
    return union_by_name([matches, _find_unpaid_orders(orders, matches)])


def _compute_match_changes(
    orders: DataFrame,
    payments: DataFrame,
    new_orders: DataFrame,
    new_payments: DataFrame,
) -> DataFrame:
    """Return inserts for new matches and new unpaid orders, and deletes for the unpaid rows of orders now paid."""
    newly_paid = match_payments(orders, new_payments)
    inserts = union_by_name(
        [
            newly_paid,
            _left_join_payments(new_orders, union_by_name([payments, new_payments])),
        ]
    )
    return to_change_set(
        inserts,
        deleted=_find_unpaid_orders(
            newly_paid, match_payments(orders, payments)
        ).distinct(),
    )
