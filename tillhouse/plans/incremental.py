"""Incremental refresh of Gold from changes in Silver.

Each Gold table records the Silver versions it was built from. For orders that have changed since, the old lines are
retracted and the new lines added, so shuffle and write volume scale with the size of the change. A table is rebuilt
in full if it is missing or its sources were rebuilt.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.changes import CHANGE, DELETE, INSERT, to_change_set
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.ids import pack_ids, unpack_ids
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.operators.summaries import Summary
from tillhouse.operators.versions import latest
from tillhouse.plans import gold
from tillhouse.plans.runs import BUILT_FROM, Outcome, RunReport, skip_table, run_stage
from tillhouse.plans.sales import scored_lines
from tillhouse.plans.upkeep import compact_if_needed
from tillhouse.session import run_in_parallel, temporary_copy
from tillhouse.sources.lake import (
    VersionPinnedSource,
    TransformedSource,
    Lake,
    DataFrameSource,
    TableSource,
)
from tillhouse.sources.tables import CommitMetadata, Table

LINE_SOURCES = ("orders", "order_items", "order_reviews")

# Additive summaries store running totals that support retraction. The others recompute the changed groups.
ADDITIVE_SUMMARIES = {
    summary.name: summary
    for summary in (gold.SELLER_PERFORMANCE, gold.PRODUCT_PERFORMANCE)
}
RECOMPUTE_KEYS = {"order_summary": "order_id", "customer_metrics": "customer_id"}

# Commit metadata key for the fact table's version immediately before its last refresh.
REFRESHED_FROM = "refreshed_from"


def refresh_gold(lake: Lake) -> RunReport:
    """Refresh the fact table from the latest Silver facts and propagate its changes to the four summaries."""
    report = run_stage(
        lake.spark, "gold", [gold.FACT_TABLE], lambda _: _refresh_fact(lake)
    )
    if report.succeeded:
        report += run_stage(
            lake.spark,
            "gold",
            gold.SUMMARIES,
            lambda name: _propagate_fact_changes(lake, name),
        )
    return report


def refresh_summary(lake: Lake, summary: Summary) -> Outcome:
    """Refresh one summary directly from the latest Silver orders, items and reviews, without a fact table."""
    table = lake.gold.table(summary.name)
    current_versions = lake.silver.versions(LINE_SOURCES)
    processed_versions = table.mark(BUILT_FROM)
    if processed_versions and current_versions.items() <= processed_versions.items():
        return skip_table(table, "up to date")

    changed_ids = (
        changed_orders(lake, processed_versions, current_versions)
        if processed_versions
        else None
    )
    if changed_ids is None:
        summary_df = unpack_ids(
            summary.of(
                scored_lines(
                    TransformedSource(
                        VersionPinnedSource(lake.silver, current_versions), pack_ids
                    )
                )
            )
        )
        return Outcome(
            rows=table.replace(summary_df, marks={BUILT_FROM: current_versions})
        )

    with temporary_copy(changed_ids) as order_ids, ExitStack() as stack:
        old_source = OrderFilteredSource(
            VersionPinnedSource(lake.silver, processed_versions), order_ids
        )

        def read_before_and_after(name: str) -> tuple[DataFrame, DataFrame]:
            """Return a table's rows for the changed orders at both versions, scanning the table only once."""
            before_df = stack.enter_context(temporary_copy(old_source.read(name)))
            spec = lake.specs[name]
            changes_df = lake.silver.table(name).changes_between(
                processed_versions[name], current_versions[name]
            )
            return before_df, latest(
                union_by_name([before_df, changes_df]), spec.merge_keys, spec.position
            )

        snapshots = zip(
            *run_in_parallel(lake.spark, read_before_and_after, LINE_SOURCES)
        )
        retracted_df, added_df = (
            scored_lines(DataFrameSource(dict(zip(LINE_SOURCES, dfs))))
            for dfs in snapshots
        )
        counts = apply_summary_delta(
            table, summary, added_df, retracted_df, {BUILT_FROM: current_versions}
        )
    return Outcome(rows=table.snapshot().rows, counts=counts)


def apply_summary_delta(
    table: Table,
    summary: Summary,
    added_df: DataFrame,
    retracted_df: DataFrame | None,
    metadata: CommitMetadata,
) -> dict[str, int]:
    """Apply added and retracted input rows to a stored summary, writing only changed groups. Return change counts."""
    if not table.exists():
        return {INSERT: table.replace(summary.of(added_df), marks=metadata)}
    counts = table.apply(
        summary.changes(table.read(hidden=True), added_df, retracted_df),
        summary.keys,
        marks=metadata,
    )
    compact_if_needed(table)
    return counts


def changed_orders(
    lake: Lake, from_versions: Mapping[str, int], to_versions: Mapping[str, int]
) -> DataFrame | None:
    """Return the IDs of orders that changed between two sets of Silver versions, or None if a table was rebuilt."""
    affected_dfs = []
    for name, version in to_versions.items():
        table = lake.silver.table(name)
        merge_keys = lake.specs[name].merge_keys
        changes_df = table.changes_between(from_versions[name], version)
        if changes_df is None:
            return None
        affected_dfs.append(changes_df)
        if "order_id" not in merge_keys:
            # An update can reassign the row to another order, so its previous order is affected too.
            affected_dfs.append(
                null_safe_semi_join(
                    table.read(from_versions[name]),
                    changes_df.filter(col(CHANGE) != INSERT),
                    merge_keys,
                )
            )
    return (
        union_by_name(df.select("order_id") for df in affected_dfs).dropna().distinct()
    )


@dataclass(frozen=True)
class OrderFilteredSource:
    """A table source that filters Silver facts to the given orders."""

    silver: TableSource
    orders: DataFrame

    def has(self, name: str) -> bool:
        return self.silver.has(name)

    def read(self, name: str) -> DataFrame:
        candidates = BloomFilter.of(self.orders, ["order_id"]).passing(
            self.silver.read(name)
        )
        return candidates.join(self.orders, "order_id", "left_semi")


def _refresh_fact(lake: Lake) -> Outcome:
    table = lake.gold.table(gold.FACT_TABLE)
    current_versions = lake.silver.versions(gold.FACT_SOURCES)
    processed_versions = table.mark(BUILT_FROM)
    if processed_versions == current_versions:
        return skip_table(table, "up to date")

    changed_ids = (
        changed_orders(lake, processed_versions, current_versions)
        if processed_versions
        else None
    )
    if changed_ids is None:
        return gold.rebuild_fact(lake)

    with temporary_copy(changed_ids) as order_ids:
        lines = gold.fact_order_items(
            OrderFilteredSource(
                VersionPinnedSource(lake.silver, current_versions), order_ids
            )
        )
        return _replace_groups(
            table,
            order_ids,
            lines,
            {BUILT_FROM: current_versions, REFRESHED_FROM: table.snapshot().number},
        )


def _propagate_fact_changes(lake: Lake, name: str) -> Outcome:
    """Apply the fact table's last refresh to a summary, or rebuild the summary if it is further behind."""
    fact_table = lake.gold.table(gold.FACT_TABLE)
    table = lake.gold.table(name)
    current_versions = fact_table.mark(BUILT_FROM)
    processed_versions = table.mark(BUILT_FROM)
    base_version = fact_table.mark(REFRESHED_FROM)
    if processed_versions == current_versions:
        return skip_table(table, "up to date")
    if (
        base_version is None
        or processed_versions != fact_table.snapshot(base_version).marks[BUILT_FROM]
    ):
        return gold.rebuild_summary(lake, name, resume=True)

    changes_df = fact_table.changes_between(base_version, fact_table.snapshot().number)
    added_df = changes_df.filter(col(CHANGE) == INSERT)
    retracted_df = changes_df.filter(col(CHANGE) == DELETE)
    if name in ADDITIVE_SUMMARIES:
        counts = apply_summary_delta(
            table,
            ADDITIVE_SUMMARIES[name],
            added_df,
            retracted_df,
            {BUILT_FROM: current_versions},
        )
        return Outcome(rows=table.snapshot().rows, counts=counts)

    group_key = RECOMPUTE_KEYS[name]
    with temporary_copy(changes_df.select(group_key).distinct()) as keys_df:
        # The added lines cover complete orders, but customer aggregates also need the customer's other orders.
        lines = (
            added_df
            if group_key == "order_id"
            else null_safe_semi_join(fact_table.read(), keys_df, [group_key])
        )
        return _replace_groups(
            table, keys_df, gold.SUMMARIES[name](lines), {BUILT_FROM: current_versions}
        )


def _replace_groups(
    table: Table,
    keys_df: DataFrame,
    replacement_df: DataFrame,
    metadata: CommitMetadata,
) -> Outcome:
    """Replace all stored rows whose key is in `keys_df` with `replacement_df`."""
    stale_df = null_safe_semi_join(table.read(), keys_df, keys_df.columns)
    counts = table.apply(
        to_change_set(replacement_df, deleted=stale_df), keys_df.columns, marks=metadata
    )
    compact_if_needed(table)
    return Outcome(rows=table.snapshot().rows, counts=counts)
