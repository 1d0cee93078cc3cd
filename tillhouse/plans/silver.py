"""Silver layer: apply each table's configured cleaning rules, lookup, aggregation and deduplication to Bronze."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import apply_lookup
from tillhouse.operators.rules import apply_rules, get_skipped_rule_warnings
from tillhouse.operators.versions import aggregate, latest, latest_in_place
from tillhouse.plans.runs import BUILT_FROM, Outcome, RunReport, skip_table, run_stage
from tillhouse.settings import Specs, build_order
from tillhouse.sources.exports import Exports
from tillhouse.sources.files import FileSystem
from tillhouse.sources.lake import BronzeSource, Lake, TableSource

# Metadata key that records the table spec and the Bronze and Silver versions after a full rebuild from Bronze.
MIRRORS = "mirrors"


@dataclass(frozen=True)
class SilverView:
    """A view that reads Silver tables from `stored` if present and otherwise computes them from `bronze` on demand.

    With `in_place`, only rows with duplicate keys are shuffled. Use it when downstream steps do not need the data
    partitioned by the deduplication key.
    """

    bronze: TableSource
    specs: Specs
    stored: TableSource | None = None
    in_place: bool = False

    def has(self, name: str) -> bool:
        return self._is_stored(name) or self.bronze.has(name)

    def read(self, name: str) -> DataFrame:
        if self._is_stored(name):
            return self.stored.read(name)
        df = self.bronze.read(name)
        return self.conform(name, df) if name in self.specs else df

    def clean(self, name: str, df: DataFrame) -> DataFrame:
        """Apply a table's row-level transformations to Bronze rows: cleaning rules, then the lookup."""
        spec = self.specs[name]
        df = apply_rules(df, spec.rules)
        return (
            apply_lookup(df, self.read(spec.lookup.table), spec.lookup)
            if spec.lookup
            else df
        )

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Clean, aggregate and deduplicate Bronze rows according to the table's spec."""
        spec = self.specs[name]
        df = self.clean(name, df)
        if spec.aggregation:
            df = aggregate(df, spec.aggregation, keep_position=bool(spec.dedup_keys))
        deduplicate = (
            latest_in_place
            if self.in_place and not (spec.lookup or spec.aggregation)
            else latest
        )
        return (
            deduplicate(df, spec.dedup_keys, spec.position) if spec.dedup_keys else df
        )

    def _is_stored(self, name: str) -> bool:
        return self.stored is not None and self.stored.has(name)


def rebuild_silver(
    lake: Lake,
    bronze: TableSource | None = None,
    tables: Iterable[str] | None = None,
    input_state: Callable[[str], Any] | None = None,
) -> RunReport:
    """Rebuild and overwrite the Silver `tables` (default: all) from `bronze` (default: the lake's Bronze layer).

    Lookup tables are built before the tables that depend on them. If given, `input_state` returns the state of a
    table's inputs, and tables already built from that state are skipped.
    """
    silver = SilverView(bronze or lake.bronze, lake.specs, lake.silver, in_place=True)
    selected_specs = {name: lake.specs[name] for name in tables or lake.specs}

    def build_table(name: str) -> Outcome:
        table = lake.silver.table(name)
        metadata = {BUILT_FROM: input_state(name)} if input_state else {}
        if metadata and table.mark(BUILT_FROM) == metadata[BUILT_FROM]:
            return skip_table(table, "up to date")
        if bronze is None:
            metadata[MIRRORS] = _get_sync_state(lake, name, table.snapshot().number + 1)
        bronze_df = silver.bronze.read(name)
        warnings = get_skipped_rule_warnings(
            bronze_df.columns, selected_specs[name].rules
        )
        return Outcome(
            rows=table.replace(silver.conform(name, bronze_df), marks=metadata),
            message="; ".join(warnings),
        )

    return sum(
        (
            run_stage(lake.spark, "silver", group, build_table)
            for group in build_order(selected_specs)
        ),
        RunReport(),
    )


def is_synced_with_bronze(lake: Lake, name: str) -> bool:
    """Return whether a stored Silver table is known to match a full rebuild from its Bronze table."""
    table = lake.silver.table(name)
    spec = lake.specs.get(name)
    if spec is None or spec.lookup:
        return False
    return table.mark(MIRRORS) == _get_sync_state(lake, name, table.snapshot().number)


def open_bronze(
    spark: SparkSession, data_dir: str, *, audited: bool = False
) -> BronzeSource:
    """Open the Bronze tables at `data_dir`, either a lake root or a directory of raw Parquet exports.

    Audit columns are added to exports only if `audited` is set.
    """
    return (
        Lake(spark, data_dir).bronze
        if _is_lake(spark, data_dir)
        else Exports(spark, data_dir, audited=audited)
    )


def open_silver(spark: SparkSession, data_dir: str) -> SilverView:
    """Open the Silver tables at `data_dir`: a lake's stored tables, or raw Parquet exports cleaned on read."""
    if _is_lake(spark, data_dir):
        lake = Lake(spark, data_dir)
        return SilverView(lake.bronze, lake.specs, lake.silver)
    exports = Exports(spark, data_dir, audited=False)
    return SilverView(exports, exports.specs)


def _get_sync_state(lake: Lake, name: str, version: int) -> dict[str, str | int]:
    return {
        "settings": repr(lake.specs[name]),
        "bronze": lake.bronze.table(name).snapshot().number,
        "silver": version,
    }


def _is_lake(spark: SparkSession, path: str) -> bool:
    return bool(FileSystem(spark, path).matching(f"{path}/{{bronze,silver}}"))
