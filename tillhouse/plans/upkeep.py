"""Maintenance for stored tables. These operations never change a table's rows or delete files."""

from __future__ import annotations

import dataclasses
import logging
import math
from collections import defaultdict
from typing import NamedTuple

from tillhouse.operators.joins import BROADCAST_BYTES
from tillhouse.plans.runs import Outcome, RunReport, run_stage
from tillhouse.session import run_in_parallel
from tillhouse.sources.lake import Lake
from tillhouse.sources.snapshots import CHANGE_COLUMNS, Snapshot, Write, scan
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20

# Number of table versions between periodic compaction checks by continuous writers.
TIDY_EVERY_VERSIONS = 16
# A periodic check rewrites the whole table only once pending changes reach this fraction of its row count.
COMPACTION_THRESHOLD_RATIO = 0.1


class FileCounts(NamedTuple):
    before: int
    after: int


def compact_lake(lake: Lake) -> RunReport:
    """Merge pending changes and compact small files in every Bronze, Silver and Gold table."""

    def compact_table(table: Table) -> Outcome:
        files_before = _file_count(table.snapshot())
        compact_changes(table)
        return Outcome(
            rows=table.snapshot().rows,
            counts={"files_before": files_before, "files_after": compact(table).after},
        )

    layers = (lake.bronze, lake.silver, lake.gold)
    tables = {table.name: table for layer in layers for table in layer.tables()}
    return run_stage(
        lake.spark, "compact", tables, lambda name: compact_table(tables[name])
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> FileCounts:
    """Compact each batch's small files into fewer, larger ones, leaving sufficiently large files untouched.

    All replacements are committed atomically as one version, so an interrupted run cannot lose or duplicate rows.
    """
    snapshot = table.snapshot()
    compacted = dataclasses.replace(
        snapshot,
        writes=_compact_small_files(
            table, snapshot.writes, snapshot.columns, target_file_bytes
        ),
        changes=_compact_small_files(
            table,
            snapshot.changes,
            snapshot.columns | CHANGE_COLUMNS,
            target_file_bytes,
        ),
        step=[],
    )
    counts = FileCounts(_file_count(snapshot), _file_count(compacted))
    if counts.after < counts.before:
        table.publish(compacted)
    log.info("compact %s: %d files before, %d after", table.name, *counts)
    return counts


def compact_changes(table: Table) -> None:
    """Rewrite a table with its pending changes applied, so reads are plain scans instead of merge-on-read."""
    snapshot = table.snapshot()
    if snapshot.changes:
        merged_write = table.write(
            snapshot.read(table.spark, table.root, in_place=True)
        )
        table.publish(
            Snapshot(
                snapshot.number,
                snapshot.columns,
                merged_write.rows,
                [merged_write],
                step=[],
            ),
            snapshot.marks,
        )


def compact_if_needed(table: Table) -> None:
    """Merge pending changes or compact small files once a threshold is reached. Call after each small write.

    Changes whose keys exceed the broadcast limit are merged immediately, because every reader would otherwise have
    to shuffle the whole table to apply them.
    """
    snapshot = table.snapshot()
    is_due = snapshot.number % TIDY_EVERY_VERSIONS == 0
    threshold_reached = (
        snapshot.changes
        and sum(write.rows for write in snapshot.changes)
        >= COMPACTION_THRESHOLD_RATIO * snapshot.rows
    )
    if snapshot.replaced_bytes > BROADCAST_BYTES or (is_due and threshold_reached):
        compact_changes(table)
    elif is_due:
        compact(table)


def find_unreferenced_folders(table: Table, keep_versions: int = 1) -> list[str]:
    """List data folders not referenced by the latest `keep_versions` versions, for a retention job to expire.

    In-progress writes are also listed, so call this only while the table has no active writers. Draft snapshots
    that a restart could still publish are excluded.
    """
    latest_version = table.snapshot().number
    retained = [
        table.snapshot(version)
        for version in range(
            max(1, latest_version - keep_versions + 1), latest_version + 1
        )
    ]
    retained += table.drafts()
    referenced_ids = {
        write.id
        for snapshot in retained
        for write in (*snapshot.writes, *snapshot.changes)
    }
    folders = table.files.matching(
        f"{table.root}/data-*/{{_write=*,batch_id=*/_write=*}}"
    )
    return [
        folder for folder in folders if folder.rpartition("=")[2] not in referenced_ids
    ]


def _compact_small_files(
    table: Table, writes: list[Write], columns: dict[str, str], target: int
) -> list[Write]:
    large_writes = []
    small_by_batch = defaultdict(list)
    for write in writes:
        (
            large_writes
            if write.bytes >= write.files * target / 2
            else small_by_batch[write.batch_id]
        ).append(write)

    def compact_batch(small_writes: list[Write]) -> list[Write]:
        target_file_count = math.ceil(
            sum(write.bytes for write in small_writes) / target
        )
        if sum(write.files for write in small_writes) <= target_file_count:
            return small_writes
        df = scan(table.spark, table.root, small_writes, columns).coalesce(
            target_file_count
        )
        return [table.write(df, small_writes[0].batch_id, beside=writes)]

    return large_writes + [
        write
        for group in run_in_parallel(
            table.spark, compact_batch, small_by_batch.values()
        )
        for write in group
    ]


def _file_count(snapshot: Snapshot) -> int:
    return sum(write.files for write in (*snapshot.writes, *snapshot.changes))
