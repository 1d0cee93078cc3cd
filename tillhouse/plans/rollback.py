"""Rollback of a bad batch across Bronze, Silver and Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tillhouse.deliveries import resolve_batch_id
from tillhouse.functions.money import INTEGER_DECIMAL_TYPE, to_cents
from tillhouse.marketplace import ITEM_KEY, TABLES
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.plans.gold import (
    FACT_SOURCES,
    FACT_TABLE,
    ReusableGold,
    is_up_to_date,
    rebuild_gold,
)
from tillhouse.plans.runs import Outcome, RunReport, skip_table, run_stage
from tillhouse.plans.silver import rebuild_silver
from tillhouse.settings import fact_names
from tillhouse.sources.lake import Lake

MONEY_COLUMNS = ("price", "freight_value", "total_amount", "payment_value")
SHOWN_COLUMNS = (
    "seller_id",
    "order_status",
    "total_amount",
    "payment_value",
    "review_score",
)


def roll_back_batch(lake: Lake, batch: str | int) -> RunReport:
    """Revert the facts in all three layers as if this batch had never been loaded, preserving later batches.

    The batch's Bronze files are only logically deleted. Silver and Gold are rebuilt, since any key may revert to an
    earlier version; if the fact table was up to date, lines of unaffected orders are reused.
    Rerun this after an interruption. `refresh` reloads the batch only if its records change.
    """
    batch_id = resolve_batch_id(batch)
    fact_tables = fact_names(lake.specs)
    reusable = _get_reusable_lines(lake, batch_id)

    def remove_batch(name: str) -> Outcome:
        table = lake.bronze.table(name)
        row_count = sum(
            write.rows
            for write in table.snapshot().writes
            if write.batch_id == batch_id
        )
        if not row_count:
            return skip_table(table, "nothing to withdraw")
        table.append(table.read().limit(0), batch_id=batch_id, whole_batch=True)
        return Outcome(rows=row_count)

    report = run_stage(lake.spark, f"withdraw {batch_id}", fact_tables, remove_batch)
    if report.succeeded:
        report += rebuild_silver(lake, tables=fact_tables)
    return report + rebuild_gold(lake, reusable) if report.succeeded else report


def diff_fact_lines(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the fact lines that were 'removed' or 'changed' between two versions, comparing amounts in cents.

    Both versions are scanned in full. Orders whose lines have the same 128-bit digest in both are treated as
    unchanged, so only the remaining lines of changed orders are shuffled for comparison.
    """
    value_columns = [name for name in before_df.columns if name not in ITEM_KEY]
    value_struct = struct(
        *(
            to_cents(name).alias(name) if name in MONEY_COLUMNS else name
            for name in value_columns
        )
    )
    old_df = before_df.select(
        *ITEM_KEY, col("total_amount").alias("amount_before"), value_struct.alias("was")
    )
    new_df = after_df.select(*ITEM_KEY, *SHOWN_COLUMNS, value_struct.alias("now"))
    change_type = (
        when(col("now").isNull(), "removed").otherwise("changed").alias("change")
    )
    changed_orders_filter = _build_changed_orders_filter(before_df, after_df)
    old_df = changed_orders_filter.passing(old_df)
    new_df = changed_orders_filter.passing(new_df)
    remaining_keys_filter = BloomFilter.of(new_df, ITEM_KEY)
    joined_df = null_safe_join(
        remaining_keys_filter.passing(old_df), new_df, ITEM_KEY, "left"
    )
    diff_df = union_by_name(
        [joined_df.filter("NOT was <=> now"), remaining_keys_filter.rejected(old_df)]
    )
    return diff_df.select(*ITEM_KEY, change_type, "amount_before", *SHOWN_COLUMNS)


def _get_reusable_lines(lake: Lake, batch_id: str) -> ReusableGold | None:
    """Return the reusable fact lines, or None if the fact table is stale or its source specs differ from `TABLES`."""
    if any(
        lake.specs.get(name) != TABLES[name] for name in FACT_SOURCES
    ) or not is_up_to_date(lake, FACT_TABLE):
        return None
    batch_dfs = {
        name: lake.bronze.read(name).filter(col("batch_id") == batch_id)
        for name in FACT_SOURCES
    }
    # The rollback may restore an earlier version of a review that belongs to a different order.
    review_versions = BloomFilter.of(batch_dfs["order_reviews"], ["review_id"]).passing(
        lake.bronze.read("order_reviews")
    )
    order_ids = union_by_name(
        df.select("order_id") for df in (*batch_dfs.values(), review_versions)
    )
    return ReusableGold(
        lake.gold.read(FACT_TABLE), BloomFilter.of(order_ids, ["order_id"])
    )


def _build_changed_orders_filter(
    before_df: DataFrame, after_df: DataFrame
) -> BloomFilter:
    values = [
        to_cents(name).cast("bigint") if name in MONEY_COLUMNS else col(name)
        for name in before_df.columns
    ]
    # xxhash64 skips nulls, so include null flags to detect a value that has moved to an adjacent column.
    hash_inputs = [*values, *(value.isNull() for value in values)]
    signed_lines = union_by_name(
        [before_df.withColumn("_sign", lit(-1)), after_df.withColumn("_sign", lit(1))]
    )
    hash_deltas = [
        F.sum(
            xxhash64(lit(salt), *hash_inputs).cast(INTEGER_DECIMAL_TYPE) * col("_sign")
        )
        for salt in range(2)
    ]
    return BloomFilter.of_groups(
        signed_lines, ["order_id"], (hash_deltas[0] != 0) | (hash_deltas[1] != 0)
    )
