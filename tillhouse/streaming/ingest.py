"""Streaming ingestion into the Bronze and Silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.deliveries import BATCHES, LIVE_BATCH_ID
from tillhouse.operators.columns import all_not_null, union_by_name
from tillhouse.plans.bronze import with_audit_columns
from tillhouse.plans.merge import merge_batch
from tillhouse.plans.silver import SilverView
from tillhouse.sources.exports import Exports
from tillhouse.sources.lake import Lake, BatchFilteredSource
from tillhouse.streaming.latest import SilverChangeStream
from tillhouse.streaming.runner import (
    MicroBatch,
    union_streams,
    deduplicate_stream,
    separate,
    start,
)


def start_live_ingest(
    lake: Lake, name: str, stream_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a fact table's live records to bronze.NAME exactly once, adding only the audit columns."""
    table = lake.bronze.table(name)
    spec = lake.specs[name]

    def append_batch(batch: MicroBatch) -> None:
        batch.append_once(
            table, with_audit_columns(batch.rows, spec, LIVE_BATCH_ID), LIVE_BATCH_ID
        )

    return start(lake, f"ingest_{name}", stream_df, append_batch, interval)


def start_live_merge(
    lake: Lake, name: str, stream_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a fact table's live records into silver.NAME.

    A record only replaces an older version, so replays are idempotent. Existing keys are tracked in streaming state,
    so micro-batches do not need to scan the table. Records with a null in the merge key could never be updated and
    go to quarantine.keyless_NAME instead.
    """
    spec = lake.specs[name]
    has_key = all_not_null(lake.specs[name].merge_keys)
    quarantine_name = f"keyless_{name}"
    audited_df = with_audit_columns(stream_df, spec, LIVE_BATCH_ID)
    cleaned_df = SilverView(lake.bronze, lake.specs, lake.silver).clean(
        name, audited_df.filter(has_key)
    )
    change_stream = SilverChangeStream.of(
        lake, f"merge_{name}", {name: cleaned_df}, lake.specs
    )

    def upsert_batch(batch: MicroBatch) -> None:
        with separate(lake, batch.rows) as batch_dfs:
            batch.append_once(
                lake.quarantine.table(quarantine_name), batch_dfs[quarantine_name]
            )
            change_stream.store(batch, name, batch_dfs[name])

    combined_df = union_by_name(
        [
            change_stream.changes,
            union_streams({quarantine_name: audited_df.filter(~has_key)}),
        ]
    )
    return start(lake, f"merge_{name}", combined_df, upsert_batch, interval)


def start_distinct_payments(
    lake: Lake, payments: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Pass each payment on to silver.distinct_payments once, however often and however late it is re-sent.

    Payments are the same if all their business columns are, as raw values.
    """
    table = lake.silver.table("distinct_payments")
    deduped_df = deduplicate_stream(
        payments.select(*lake.specs["order_payments"].columns)
    )
    return start(
        lake,
        "distinct_payments",
        deduped_df,
        lambda batch: batch.append_once(table, batch.rows),
        interval,
    )


def stream_cdc_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Bootstrap Silver orders from the batches if needed, apply the live CDC stream, and return the result.

    Late or replayed rows never overwrite newer versions. Live rows without an order_id go to quarantine.keyless_orders.
    """
    lake = Lake(spark, lake_dir)
    exports = Exports(spark, data_dir)
    if not lake.silver.has("orders"):
        merge_batch(
            lake,
            "orders",
            BatchFilteredSource(exports, BATCHES)
            .read("orders")
            .filter("order_id IS NOT NULL"),
        )
    start_live_merge(
        lake,
        "orders",
        exports.stream("orders").filter(col("batch_id") == LIVE_BATCH_ID),
    ).awaitTermination()
    return lake.silver.read("orders").select(*lake.specs["orders"].columns, "batch_id")


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate the payments stream and return the distinct payments.

    A correction counts as a separate payment, even if only the formatting of the amount differs.
    """
    lake = Lake(spark, lake_dir)
    start_distinct_payments(
        lake, Exports(spark, data_dir).stream("order_payments")
    ).awaitTermination()
    return lake.silver.read("distinct_payments")
