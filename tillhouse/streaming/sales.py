"""Streaming sales aggregates, maintained incrementally from each micro-batch's inserts and updates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_trunc, expr, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import to_cents, cents_to_currency
from tillhouse.functions.parsing import read_time
from tillhouse.marketplace import ITEM_KEY
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.rules import apply_rules
from tillhouse.operators.summaries import Summary
from tillhouse.operators.versions import latest
from tillhouse.plans.gold import PRODUCT_PERFORMANCE
from tillhouse.plans.incremental import (
    LINE_SOURCES,
    apply_summary_delta,
    refresh_summary,
)
from tillhouse.plans.runs import BUILT_FROM
from tillhouse.plans.sales import with_category, with_details
from tillhouse.plans.silver import SilverView, open_silver
from tillhouse.session import run_in_parallel
from tillhouse.sources.exports import Exports
from tillhouse.sources.lake import Lake, TableSource
from tillhouse.streaming.latest import SilverChangeStream
from tillhouse.streaming.runner import MicroBatch, deduplicate_stream, separate, start

HOURLY_ORDERS = Summary(
    "hourly_orders",
    ("hour_start",),
    totals=lambda: {"_orders": count_if("is_order")},
    measures=lambda: {
        "order_count": col("_orders"),
        "customer_count": col("_rows") - col("_orders"),
    },
)

CATEGORY_SALES = Summary(
    "category_sales",
    ("category", "seller_state"),
    totals=lambda: {"_price_cents": F.sum(to_cents("price"))},
    measures=lambda: {
        "units": col("_rows"),
        "revenue": cents_to_currency(zeroifnull("_price_cents")),
    },
)


def start_hourly_orders(
    lake: Lake, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep gold.hourly_orders: the exact number of distinct orders and buyers per hour of purchase."""
    table = lake.gold.table(HOURLY_ORDERS.name)
    purchase_hour = date_trunc("hour", read_time(col("order_purchase_timestamp")))
    hourly_ids_df = orders.filter("order_id IS NOT NULL").select(
        purchase_hour.alias("hour_start"),
        expr("stack(2, true, order_id, false, customer_id) AS (is_order, id)"),
    )

    def update_counts(batch: MicroBatch) -> None:
        if batch.is_in(table):
            batch.discard()
        else:
            apply_summary_delta(table, HOURLY_ORDERS, batch.rows, None, batch.marks)

    return start(
        lake,
        HOURLY_ORDERS.name,
        deduplicate_stream(hourly_ids_df.dropna()),
        update_counts,
        interval,
    )


def start_category_sales(
    lake: Lake, items: DataFrame, dimensions: TableSource, interval: str | None = None
) -> StreamingQuery:
    """Keep gold.category_sales: units and revenue per category and seller state.

    silver.counted_items notes for each item what was counted and where, as the Silver `dimensions` had it when
    the row arrived. A correction withdraws exactly that, also from another group.
    """
    items_table = lake.silver.table("counted_items")
    sales_table = lake.gold.table(CATEGORY_SALES.name)
    spec = lake.specs["order_items"]
    cleaned_df = apply_rules(items, spec.rules).select(
        *ITEM_KEY, "product_id", "seller_id", "price", *spec.position
    )
    change_stream = SilverChangeStream.of(
        lake,
        CATEGORY_SALES.name,
        {"counted_items": cleaned_df},
        {"counted_items": spec},
    )

    def update_sales(batch: MicroBatch) -> None:
        with separate(lake, batch.rows) as batch_dfs:
            enriched_df = with_details(
                with_category(batch_dfs["counted_items"], dimensions),
                dimensions,
                "seller",
                "state",
            )
            change_stream.store(
                batch, "counted_items", enriched_df.drop("product_id", "seller_id")
            )
        processed_version = sales_table.mark(BUILT_FROM)
        current_version = items_table.snapshot().number
        changes_df = (
            items_table.changes_between(processed_version, current_version)
            if processed_version
            else None
        )
        if changes_df is None:
            sales_table.replace(
                CATEGORY_SALES.of(items_table.read(current_version)),
                marks={BUILT_FROM: current_version},
            )
        else:
            retracted_df = null_safe_semi_join(
                items_table.read(processed_version), changes_df, ITEM_KEY
            )
            apply_summary_delta(
                sales_table,
                CATEGORY_SALES,
                latest(changes_df, ITEM_KEY),
                retracted_df,
                {BUILT_FROM: current_version},
            )

    return start(
        lake, CATEGORY_SALES.name, change_stream.changes, update_sales, interval
    )


def start_gold_summaries(
    lake: Lake,
    streams: Mapping[str, DataFrame],
    summaries: Iterable[Summary],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the orders, order_items and order_reviews streams into Silver and refresh the Gold `summaries`.

    An item is counted once both it and its order have arrived, regardless of which arrives first.
    """
    summaries, silver = list(summaries), SilverView(
        lake.bronze, lake.specs, lake.silver
    )
    cleaned_streams = {name: silver.clean(name, df) for name, df in streams.items()}
    change_stream = SilverChangeStream.of(
        lake, "gold_summaries", cleaned_streams, lake.specs
    )

    def update_summaries(batch: MicroBatch) -> None:
        with separate(lake, batch.rows) as batch_dfs:
            run_in_parallel(
                lake.spark,
                lambda name: change_stream.store(batch, name, batch_dfs[name]),
                batch_dfs,
            )
        run_in_parallel(
            lake.spark, lambda summary: refresh_summary(lake, summary), summaries
        )

    return start(
        lake, "gold_summaries", change_stream.changes, update_summaries, interval
    )


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return distinct order and customer counts per purchase hour, computed from the orders stream.

    Late rows update their hour with no lateness limit. An order whose versions have different purchase hours is
    counted in each of them.
    """
    lake = Lake(spark, lake_dir)
    start_hourly_orders(
        lake, Exports(spark, data_dir).stream("orders")
    ).awaitTermination()
    return lake.gold.read(HOURLY_ORDERS.name)


def stream_category_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return units and revenue per category and seller state, computed from the order items stream.

    Only the latest version of an item is counted, whether or not its order has arrived.
    """
    lake = Lake(spark, lake_dir)
    items = Exports(spark, data_dir).stream("order_items")
    start_category_sales(lake, items, open_silver(spark, data_dir)).awaitTermination()
    return lake.gold.read(CATEGORY_SALES.name)


def stream_gold_product_performance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the Gold product performance table, computed from the orders, items and reviews streams.

    After each micro-batch, the stored table matches a full rebuild from all rows received so far.
    """
    lake = Lake(spark, lake_dir)
    exports = Exports(spark, data_dir)
    streams = {name: exports.stream(name) for name in LINE_SOURCES}
    start_gold_summaries(lake, streams, [PRODUCT_PERFORMANCE]).awaitTermination()
    return lake.gold.read(PRODUCT_PERFORMANCE.name)
