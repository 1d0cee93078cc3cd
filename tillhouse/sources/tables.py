"""Versioned tables on plain Parquet: write to a new directory, then commit it.

Files are never overwritten or deleted. A write becomes visible when a numbered commit file referencing it appears
in the table's `_versions` directory, after which the catalog view is updated. As a result, readers never see a
partial write, a failed job leaves the table unchanged, and earlier versions stay readable. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from tillhouse.operators.changes import CHANGE, DELETE, INSERT, UPDATE
from tillhouse.operators.columns import alias_columns
from tillhouse.session import PARQUET_CODEC
from tillhouse.sources.files import FileSystem
from tillhouse.sources.snapshots import Snapshot, Write, scan

# Job progress metadata stored with a commit. A callable is evaluated after the data is written and can abort
# the commit by raising.
CommitMetadata = Mapping[str, Any] | Callable[[], Mapping[str, Any]]

# Called with the table name and the snapshot about to be committed; raises to reject the snapshot.
SnapshotValidator = Callable[[str, Snapshot], None]

# Hash table overhead per key, in addition to the key's own bytes.
KEY_OVERHEAD_BYTES = 96

# Tables are written concurrently and would otherwise race to create their database.
_CREATE_DATABASE_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when the table or the requested version has never been committed."""


class Table:
    """A versioned table in `database_folder`, registered in the catalog as the view `database.name`."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystem,
        database: str,
        database_folder: str,
        name: str,
        gate: SnapshotValidator | None,
    ) -> None:
        self.spark, self.files = spark, files
        self.name = f"{database}.{name}"
        self.root = f"{database_folder}/{name}"
        self._database = database
        self._database_folder = database_folder
        self._gate = gate
        self._newest_known = Snapshot()

    def exists(self) -> bool:
        """Return whether any version has been committed. This does not guarantee that the table is readable."""
        return self._newest_known.number > 0 or self.files.exists(self._record(1))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest one (an empty version 0 before the first commit)."""
        if version is not None and version != self._newest_known.number:
            if not self.files.exists(self._record(version)):
                raise MissingTableError(f"{self.name} has no version {version}")
            return Snapshot.from_json(self.files.read_text(self._record(version)))
        if version is None:
            self._newest_known = self.snapshot(self._newest_number())
        return self._newest_known

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the commit metadata value for `name` from the latest snapshot."""
        return self.snapshot().marks.get(name, default)

    def read(self, version: int | None = None, *, hidden: bool = False) -> DataFrame:
        """Read a version of the table, the latest by default. Later writes do not affect the result."""
        snapshot = self.snapshot(version)
        if not snapshot.number:
            raise MissingTableError(f"{self.name} does not exist at {self.root}")
        df = snapshot.read(self.spark, self.root)
        return (
            df
            if hidden or not snapshot.hidden_columns
            else df.drop(*snapshot.hidden_columns)
        )

    def changes_between(self, start_version: int, end_version: int) -> DataFrame | None:
        """Return the changes in (start_version, end_version], typed by `CHANGE`, or None if the table was rebuilt."""
        change_sets = [
            self.snapshot(version).step
            for version in range(start_version + 1, end_version + 1)
        ]
        if None in change_sets:
            return None
        writes = [write for change_set in change_sets for write in change_set]
        if not writes:
            return self.read(end_version).limit(0).withColumn(CHANGE, lit(INSERT))
        return scan(
            self.spark,
            self.root,
            writes,
            self.snapshot(end_version).columns | {CHANGE: "string"},
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        batch_id: str | None = None,
        marks: CommitMetadata | None = None,
        recipe: str | None = None,
    ) -> int:
        """Overwrite the table with `rows`, discarding earlier commit metadata. Returns the row count."""
        current = self.snapshot()
        write = self.write(rows, batch_id)
        new_snapshot = Snapshot(current.number, dict(rows.dtypes), write.rows, [write])
        self.publish(new_snapshot, marks, recipe)
        return write.rows

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and read it back."""
        self.replace(rows)
        return self.read()

    def append(
        self,
        rows: DataFrame,
        *,
        batch_id: str | None = None,
        whole_batch: bool = False,
        marks: CommitMetadata | None = None,
    ) -> int:
        """Append `rows`, overwriting the batch's existing rows if `whole_batch` is set. Returns the number written.

        Columns are matched by name. New columns are added to the schema and existing ones are never dropped.
        """
        current = self.snapshot()
        if current.changes:
            raise ValueError(f"{self.name} is kept by key; add rows to it as changes")
        columns = self._widened(current, rows)
        retained_writes = [
            write
            for write in current.writes
            if not (whole_batch and write.batch_id == batch_id)
        ]
        writes = [*retained_writes, self.write(rows, batch_id, beside=retained_writes)]
        total_rows = sum(write.rows for write in writes)
        self.publish(
            dataclasses.replace(
                current, columns=columns, rows=total_rows, writes=writes, step=None
            ),
            marks,
        )
        return writes[-1].rows

    def apply(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        *,
        marks: CommitMetadata | None = None,
        recipe: str | None = None,
    ) -> dict[str, int]:
        """Commit inserts, updates and deletes, one per affected row. Returns the count for each change type.

        Only the changes are written, so the cost does not depend on the size of the table.
        `tillhouse.plans.upkeep` later compacts them into the base data.
        """
        current = self.snapshot()
        if not current.number:
            raise MissingTableError(f"{self.name} does not exist at {self.root}")
        if current.changes and current.keys != list(keys):
            raise ValueError(
                f"{self.name} holds changes by {current.keys}; compact it before using {list(keys)}"
            )
        columns = self._widened(current, changes.drop(CHANGE))
        key_bytes = octet_length(concat_ws("", *keys)) + KEY_OVERHEAD_BYTES
        metrics = {
            change_type: count_if(col(CHANGE) == change_type)
            for change_type in (INSERT, UPDATE, DELETE)
        }
        metrics["replaced_bytes"] = zeroifnull(
            F.sum(when(col(CHANGE) != INSERT, key_bytes))
        )
        observation = Observation()
        versioned_df = changes.observe(observation, *alias_columns(metrics)).withColumn(
            "_version", lit(current.number + 1)
        )
        write = self.write(versioned_df, beside=current.changes)
        counts = {
            change_type: observation.get[change_type]
            for change_type in (INSERT, UPDATE, DELETE)
        }
        change_set = [write] if write.rows else []
        new_snapshot = dataclasses.replace(
            current,
            columns=columns,
            rows=current.rows + counts[INSERT] - counts[DELETE],
            changes=current.changes + change_set,
            keys=list(keys),
            replaced_bytes=current.replaced_bytes + observation.get["replaced_bytes"],
            step=change_set,
        )
        self.publish(new_snapshot, marks, recipe)
        return counts

    def note(self, marks: CommitMetadata) -> None:
        """Commit a metadata-only version with the given `marks`."""
        self.publish(dataclasses.replace(self.snapshot(), step=[]), marks)

    def write(
        self, rows: DataFrame, batch_id: str | None = None, beside: Sequence[Write] = ()
    ) -> Write:
        """Write `rows` without committing them, counting them in the same pass.

        `batch_id` is the partition value. If a write in `beside` has the same columns, its directory is reused so
        that both can be read in a single scan.
        """
        columns = sorted(rows.columns)
        compatible_writes = [
            other
            for other in beside
            if other.columns == columns and bool(other.batch_id) == bool(batch_id)
        ]
        folder = (
            compatible_writes[0].folder
            if compatible_writes
            else f"data-{uuid.uuid4().hex}"
        )
        write = Write(folder, f"w{uuid.uuid4().hex}", batch_id, columns)
        observation = Observation()
        observed_df = (rows.drop("batch_id") if batch_id else rows).observe(
            observation, count("*").alias("rows")
        )
        path = f"{self.root}/{write.path}"
        writer = observed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(path, compression=PARQUET_CODEC)
        file_count, size_bytes = self.files.usage(path)
        return dataclasses.replace(
            write, rows=observation.get["rows"], files=file_count, bytes=size_bytes
        )

    def publish(
        self,
        updated: Snapshot,
        marks: CommitMetadata | None = None,
        recipe: str | None = None,
    ) -> None:
        """Commit an updated copy of the latest snapshot as the next version. Fails on a concurrent commit.

        `recipe` identifies all external inputs that determine the new rows. If it is given, the snapshot is staged
        as a draft before validation, so that a job that stops before committing can `resume` from it.
        """
        metadata = marks() if callable(marks) else marks or {}
        snapshot = dataclasses.replace(
            updated, number=updated.number + 1, marks={**updated.marks, **metadata}
        )
        if recipe and self._gate:
            draft_path = f"{self._draft_folder(snapshot.number)}/{_digest(recipe)}-{uuid.uuid4().hex}.json"
            self.files.publish_text(draft_path, snapshot.to_json())
        self._release(snapshot)

    def resume(self, recipe: str) -> bool:
        """Commit a draft staged with this `recipe` if all its files exist. Returns whether a draft was committed.

        The draft is validated again. Drafts expire as soon as any other version is committed.
        """
        current = self.snapshot()
        committed_ids = {write.id for write in (*current.writes, *current.changes)}
        for draft in self.drafts(recipe):
            if all(
                write.id in committed_ids or self._is_whole(write)
                for write in (*draft.writes, *draft.changes)
            ):
                self._release(draft)
                return True
        return False

    def drafts(self, recipe: str | None = None) -> list[Snapshot]:
        """List the snapshots staged for the next version, optionally filtered by `recipe`."""
        pattern = f"{self._draft_folder(self.snapshot().number + 1)}/{_digest(recipe) if recipe else ''}*.json"
        return [
            Snapshot.from_json(self.files.read_text(path))
            for path in self.files.matching(pattern)
        ]

    def register(self) -> None:
        """Create or update the catalog view for the latest version. Altering it in place keeps it available."""
        query = self.snapshot().view_text(self.spark, self.root)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
        else:
            with _CREATE_DATABASE_LOCK:
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION ?",
                    [self._database_folder],
                )
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {query}")

    def is_registered(self) -> bool:
        """Return whether the catalog view is at the latest version. Unlike `register`, this lists no data files."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        view_metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        return (
            view_metadata.get("view_text")
            == self.snapshot().view_text(self.spark, self.root).strip()
        )

    def _release(self, snapshot: Snapshot) -> None:
        if self._gate:
            self._gate(self.name, snapshot)
        snapshot_json = snapshot.to_json()
        self.files.publish_text(self._record(snapshot.number), snapshot_json)
        self._newest_known = Snapshot.from_json(snapshot_json)
        self.register()

    def _is_whole(self, write: Write) -> bool:
        path = f"{self.root}/{write.path}"
        return self.files.exists(path) and self.files.usage(path) == (
            write.files,
            write.bytes,
        )

    def _record(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"

    def _draft_folder(self, number: int) -> str:
        return f"{self.root}/_drafts/{number:010d}"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, stride = self._newest_known.number, 1
        while stride:
            if self.files.exists(self._record(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _widened(self, current: Snapshot, rows: DataFrame) -> dict[str, str]:
        for name, data_type in rows.dtypes:
            if current.columns.get(name, data_type) != data_type:
                raise TypeError(
                    f"{self.name}.{name} is stored as {current.columns[name]}, not {data_type}"
                )
        return current.columns | dict(rows.dtypes)


def _digest(recipe: str) -> str:
    return hashlib.sha256(recipe.encode()).hexdigest()
