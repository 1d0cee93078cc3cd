"""Erasure of personal data (PII) for long-inactive customers.

A lake retains every table version, plus copies of rows in quarantine and in streaming state, so writing a new
version would erase nothing. Instead, the data is migrated to a new lake that has never held the erased values and
takes over the catalog names. Erasure is complete only once the owner of the old lake has deleted its directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tillhouse.deliveries import ALL_BATCH_IDS, MALFORMED_RECORD
from tillhouse.marketplace import REVIEW_COMMENTS, TABLES
from tillhouse.operators.columns import quoted, union_by_name
from tillhouse.operators.ids import pack_ids, unpack_ids
from tillhouse.operators.joins import skew_aware_join, null_safe_semi_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.plans.bronze import LAST_LIVE_LINE
from tillhouse.plans.gold import (
    FACT_SOURCES,
    FACT_TABLE,
    ReusableGold,
    is_up_to_date,
    rebuild_gold,
)
from tillhouse.plans.runs import Outcome, RunReport, skip_table, run_stage
from tillhouse.plans.silver import SilverView, is_synced_with_bronze, rebuild_silver
from tillhouse.quality.inventory import personal_values
from tillhouse.session import run_in_parallel, temporary_copy
from tillhouse.sources.lake import Lake
from tillhouse.sources.snapshots import Snapshot, Write
from tillhouse.sources.tables import Table

# Metadata key for the lineage of a migrated Bronze table: source lake, source table versions and cutoff date.
ERASED_FROM = "erased_from"

LOAD_METADATA_KEYS = (*ALL_BATCH_IDS, LAST_LIVE_LINE)

# Gold tables that do not depend on any erased value.
NON_PII_SUMMARIES = ("order_summary", "seller_performance", "product_performance")


def erase_inactive_customers(source: Lake, target: Lake, cutoff: date) -> RunReport:
    """Migrate `source` to the new lake `target`, erasing customers whose last purchase was before `cutoff`.

    Their addresses are deleted, and the customer ID on their orders and the title and message of those orders'
    reviews are set to null, including in duplicate and superseded rows. Silver and Gold are rebuilt with the same
    monetary totals. Customers with no parseable purchase timestamp are retained. Load metadata is carried over, so
    `refresh` does not re-ingest erased data unless the files change. `source` is only read, and must not be written
    to during the migration. If interrupted, call this again to resume.
    """
    first_root, second_root = sorted(f"{lake.root}/" for lake in (source, target))
    if second_root.startswith(first_root):
        raise ValueError(f"The successor must lie apart from {source.root}")
    table_names = source.bronze.names()
    lineage = {
        "lake": source.root,
        "versions": source.bronze.versions(table_names),
        "cut_off": cutoff.isoformat(),
    }
    if any(table.mark(ERASED_FROM) != lineage for table in target.bronze.tables()):
        raise ValueError(f"{target.root} already holds other tables; name a new folder")

    # Stored Silver may lag behind Bronze and miss a purchase that makes a customer active again.
    synced_silver = source.silver if is_synced_with_bronze(source, "orders") else None
    latest_orders = SilverView(source.bronze, source.specs, synced_silver).read(
        "orders"
    )
    purchases = latest_orders.select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    with (
        (
            nullcontext(purchases) if synced_silver else temporary_copy(purchases)
        ) as orders,
        temporary_copy(_inactive_customers(orders, cutoff)) as customer_ids,
        temporary_copy(
            null_safe_semi_join(orders, customer_ids, ["customer_id"]).select(
                "order_id"
            )
        ) as order_ids,
    ):
        to_erase = _ErasureTargets(customer_ids, order_ids)

        def migrate_table(name: str) -> Outcome:
            return _migrate_bronze_table(
                name,
                source.bronze.table(name),
                target.bronze.table(name),
                to_erase,
                lineage,
            )

        report = run_stage(source.spark, "erase", table_names, migrate_table)
        if report.succeeded:
            report += rebuild_silver(
                target, tables=[name for name in table_names if name in target.specs]
            )
        if report.succeeded:
            report += rebuild_gold(target, _get_reusable_gold(source, target, to_erase))
    return report


def audit_erasure(source: Lake, target: Lake) -> DataFrame:
    """Count the rows and PII values per table before and after erasure, using the stored files of both lakes."""
    keys = ["layer", "table_name"]
    before = personal_values(source).toDF(*keys, "rows_before", "personal_before")
    after = personal_values(target).toDF(*keys, "rows_after", "personal_after")
    metrics = ("rows_before", "rows_after", "personal_before", "personal_after")
    return (
        union_by_name([before, after])
        .groupBy(*keys)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )


@dataclass(frozen=True)
class _ErasureTargets:
    """The distinct IDs of the `customers` to erase and of their `orders`."""

    customers: DataFrame
    orders: DataFrame

    def erased_from(self, table_name: str, df: DataFrame) -> DataFrame:
        if table_name == "customers":
            id_filter = BloomFilter.of(self.customers, ["customer_id"])
            false_positives = skew_aware_join(
                id_filter.passing(df), self.customers, "customer_id", "left_anti"
            )
            return union_by_name([id_filter.rejected(df), false_positives])
        if table_name == "orders":
            return _redact_columns(df, self.customers, ["customer_id"])
        return (
            _redact_columns(df, self.orders, REVIEW_COMMENTS)
            if table_name == "order_reviews"
            else df
        )


def _inactive_customers(orders: DataFrame, cutoff: date) -> DataFrame:
    last_purchases = (
        pack_ids(orders)
        .groupBy("customer_id")
        .agg(F.max("order_purchase_timestamp").alias("last_purchase"))
    )
    return unpack_ids(
        last_purchases.filter(col("last_purchase") < lit(cutoff))
        .select("customer_id")
        .dropna()
    )


def _get_reusable_gold(
    source: Lake, target: Lake, to_erase: _ErasureTargets
) -> ReusableGold | None:
    """Return the reusable Gold data, or None if the fact table is stale or its sources have non-default specs."""
    has_default_specs = all(
        source.specs.get(name) == target.specs.get(name) == TABLES[name]
        for name in FACT_SOURCES
    )
    if not (has_default_specs and is_up_to_date(source, FACT_TABLE)):
        return None
    fresh_tables = [name for name in NON_PII_SUMMARIES if is_up_to_date(source, name)]
    summaries = {
        name: source.gold.table(name).read(hidden=True) for name in fresh_tables
    }
    return ReusableGold(
        source.gold.read(FACT_TABLE),
        BloomFilter.of(to_erase.orders, ["order_id"]),
        summaries,
    )


def _redact_columns(df: DataFrame, ids: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set `columns` to null in rows matching `ids`, along with any malformed-record text, which repeats the values."""
    id_filter = BloomFilter.of(ids, ids.columns)
    flagged = skew_aware_join(
        id_filter.passing(df), ids.withColumn("_due", lit(True)), ids.columns
    )
    pii_columns = [name for name in (*columns, MALFORMED_RECORD) if name in df.columns]
    redacted = flagged.withColumns(
        {name: when(col("_due").isNull(), col(name)) for name in pii_columns}
    )
    return union_by_name([id_filter.rejected(df), redacted.drop("_due")])


def _migrate_bronze_table(
    name: str, source: Table, target: Table, to_erase: _ErasureTargets, lineage: dict
) -> Outcome:
    """Apply the erasure to a Bronze table batch by batch and publish the result as the first version of `target`."""
    if target.exists():
        return skip_table(target, "already handed over")
    snapshot = source.snapshot()
    source_df = source.read(hidden=True)

    def rewrite_batch(batch_id: str | None) -> Write:
        batch_df = (
            source_df.filter(col("batch_id") == batch_id) if batch_id else source_df
        )
        return target.write(
            to_erase.erased_from(name, batch_df).select(*map(quoted, snapshot.columns)),
            batch_id,
        )

    batch_ids = {write.batch_id for write in snapshot.writes}
    writes = run_in_parallel(
        source.spark, rewrite_batch, [None] if None in batch_ids else sorted(batch_ids)
    )
    new_snapshot = Snapshot(
        columns=snapshot.columns,
        rows=sum(write.rows for write in writes),
        writes=writes,
    )
    load_metadata = {
        key: value for key, value in snapshot.marks.items() if key in LOAD_METADATA_KEYS
    }
    target.publish(new_snapshot, load_metadata | {ERASED_FROM: lineage})
    return Outcome(
        rows=new_snapshot.rows, counts={"deleted": snapshot.rows - new_snapshot.rows}
    )
