"""Incremental upserts into Silver fact tables by merge key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, current_timestamp

from tillhouse.deliveries import MERGED_AT
from tillhouse.operators.changes import DELETE, INSERT, UPDATE, compute_upserts
from tillhouse.operators.versions import latest, latest_in_place
from tillhouse.plans.runs import Outcome, RunReport, skip_table, run_stage
from tillhouse.plans.silver import SilverView
from tillhouse.plans.upkeep import compact_if_needed
from tillhouse.session import temporary_copy
from tillhouse.settings import TableSpec, fact_names
from tillhouse.sources.lake import BronzeSource, Lake
from tillhouse.sources.tables import Table

# Commit metadata key listing the Bronze parts (writes or files) whose live rows have been merged.
MERGED_PARTS = "merged_parts"

# Commit metadata key naming the stream whose state has every stored key's latest position. Other writers clear it.
MIRRORED_BY = "mirrored_by"

# Merge metrics reported for each table.
MERGE_COUNTS = (
    "live_rows",
    "rows_before",
    "rows_updated",
    "rows_inserted",
    "rows_after",
)


def merge_live(
    lake: Lake, bronze: BronzeSource | None = None, tables: Iterable[str] | None = None
) -> RunReport:
    """Upsert live rows from `bronze` (default: `lake.bronze`) into the Silver fact `tables` (default: all).

    Live rows are cleaned like batch rows and deduplicated to the latest per merge key. Each then replaces all
    stored rows with its key, or is inserted; keys containing null never match. Missing Silver tables are created.
    Files processed by an earlier merge are skipped, without relying on timestamps.
    Changes staged by an interrupted merge of the same files are committed instead of recomputed.
    """
    silver = SilverView(bronze or lake.bronze, lake.specs, lake.silver)
    return run_stage(
        lake.spark,
        "merge",
        tables or fact_names(lake.specs),
        lambda name: _merge_table(lake, silver, name),
    )


def merge_batch(lake: Lake, name: str, bronze_df: DataFrame) -> dict[str, int]:
    """Clean stored Bronze rows and upsert them into a Silver fact table. Return the insert and update counts.

    Keys are matched null-safely and a stored row is only replaced by a later one. The merge is therefore idempotent
    and independent of batch order: the table ends up with the latest row for each merge key.
    """
    spec = lake.specs[name]
    if reason := _get_merge_skip_reason(spec):
        raise ValueError(f"{name}: {reason}")
    cleaned_df = SilverView(lake.bronze, lake.specs, lake.silver).clean(name, bronze_df)
    return upsert(lake.silver.table(name), cleaned_df, spec, in_place=True)


def upsert(
    table: Table,
    df: DataFrame,
    spec: TableSpec,
    metadata: Mapping[str, Any] | None = None,
    *,
    in_place: bool = False,
) -> dict[str, int]:
    """Upsert the latest row for each merge key from `df` into `table`, using null-safe key matching.

    Create the table if it is missing, and return counts by change type. With `in_place`, deduplication scans `df`
    several times instead of shuffling all of it.
    """
    latest_df = (latest_in_place if in_place else latest)(
        df, spec.merge_keys, spec.position
    )
    # Materialize the source so Spark knows its size and can broadcast a small batch, avoiding a shuffle of the target.
    with (
        temporary_copy(latest_df) if table.exists() else nullcontext(latest_df)
    ) as source_df:
        return _write_upserts(table, source_df, spec, metadata or {}, nulls_match=True)


def _merge_table(lake: Lake, silver: SilverView, name: str) -> Outcome:
    spec = lake.specs[name]
    table = lake.silver.table(name)
    base_snapshot = table.snapshot()
    counts = dict.fromkeys(MERGE_COUNTS, 0) | {
        "rows_before": base_snapshot.rows,
        "rows_after": base_snapshot.rows,
    }
    if reason := _get_merge_skip_reason(spec):
        return skip_table(table, reason, counts)
    live_df, parts = silver.bronze.live_rows(
        name, set(base_snapshot.marks.get(MERGED_PARTS, ()))
    )
    if live_df is None:
        return skip_table(table, "no new live rows", counts)

    # A lookup table can change between runs without affecting the spec or parts, so such merges cannot be resumed.
    recipe = None if spec.lookup else repr((spec, parts))
    if recipe and table.resume(recipe):
        counts |= {"live_rows": live_df.count()} | _compute_merge_counts(
            base_snapshot, table.snapshot()
        )
        compact_if_needed(table)
        return Outcome(rows=counts["rows_after"], counts=counts)

    input_metrics = Observation()
    cleaned_df = silver.clean(
        name, live_df.observe(input_metrics, count("*").alias("live_rows"))
    )
    latest_df = latest(cleaned_df, spec.merge_keys, spec.position).withColumn(
        MERGED_AT, current_timestamp()
    )
    # Spark drops the input observation if the plan turns out to be empty, so a second observation detects that case.
    output_metrics = Observation()
    with temporary_copy(
        latest_df.observe(output_metrics, count("*").alias("rows"))
    ) as source_df:
        if not output_metrics.get["rows"]:
            return skip_table(table, "no new live rows", counts)
        change_counts = _write_upserts(
            table,
            source_df,
            spec,
            {MERGED_PARTS: parts},
            nulls_match=False,
            recipe=recipe,
        )
    rows_after = table.snapshot().rows
    counts |= input_metrics.get | {
        "rows_updated": change_counts[UPDATE],
        "rows_inserted": change_counts[INSERT],
        "rows_after": rows_after,
    }
    return Outcome(rows=rows_after, counts=counts)


def _write_upserts(
    table: Table,
    source_df: DataFrame,
    spec: TableSpec,
    metadata: Mapping[str, Any],
    *,
    nulls_match: bool,
    recipe: str | None = None,
) -> dict[str, int]:
    if not table.exists():
        return {
            INSERT: table.replace(source_df, marks=metadata, recipe=recipe),
            UPDATE: 0,
            DELETE: 0,
        }
    changes_df = compute_upserts(table.read(), source_df, spec, nulls_match=nulls_match)
    counts = table.apply(
        changes_df,
        spec.merge_keys,
        marks={**metadata, MIRRORED_BY: None},
        recipe=recipe,
    )
    compact_if_needed(table)
    return counts


def _compute_merge_counts(before: Snapshot, after: Snapshot) -> dict[str, int]:
    """Derive merge metrics from two snapshots. Merges never delete, so any change that is not an insert is an update."""
    inserted_count = after.rows - before.rows
    changed_count = (
        sum(write.rows for write in after.step) if before.number else inserted_count
    )
    return {
        "rows_updated": changed_count - inserted_count,
        "rows_inserted": inserted_count,
        "rows_after": after.rows,
    }


def _get_merge_skip_reason(spec: TableSpec) -> str | None:
    if not spec.is_fact or spec.aggregation:
        return "only facts that are not aggregated take changes"
    return None if spec.merge_keys else "no merge keys"
