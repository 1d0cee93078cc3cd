"""The data lake: Bronze, Silver, Gold, quarantine and model tables, plus streaming state, under one root directory."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.deliveries import LIVE_BATCH_ID
from tillhouse.marketplace import TABLES
from tillhouse.session import prepare, new_scratch_dir
from tillhouse.settings import Specs
from tillhouse.sources.files import FileSystem
from tillhouse.sources.snapshots import scan
from tillhouse.sources.tables import SnapshotValidator, MissingTableError, Table

LAKE_SETTING = "spark.tillhouse.lake"
PREFIX_SETTING = "spark.tillhouse.databasePrefix"


class TableSource(Protocol):
    """A source of named tables: a lake layer, a directory of exports, or a view over either."""

    def has(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


class BronzeSource(TableSource, Protocol):
    """A source of Bronze tables that supports incremental reads of live rows."""

    def live_rows(
        self, name: str, processed_parts: Collection[str]
    ) -> tuple[DataFrame | None, list[str]]:
        """Return the live rows from unprocessed parts (None if no part is new) and the IDs of all parts."""


class Layer:
    """The tables of one catalog database."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystem,
        database: str,
        folder: str,
        gate: SnapshotValidator | None,
    ) -> None:
        self._spark = spark
        self._files = files
        self._database = database
        self._folder = folder
        self._gate = gate
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        table = Table(
            self._spark, self._files, self._database, self._folder, name, self._gate
        )
        return self._tables.setdefault(name, table)

    def names(self) -> list[str]:
        """List the names of all existing tables."""
        candidates = (
            path.split("/")[-2]
            for path in self._files.matching(f"{self._folder}/*/_versions")
        )
        return [name for name in candidates if self.has(name)]

    def tables(self) -> list[Table]:
        return [self.table(name) for name in self.names()]

    def has(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def live_rows(
        self, name: str, processed_parts: Collection[str]
    ) -> tuple[DataFrame | None, list[str]]:
        """See `BronzeSource`. Each part is a non-empty write to the live batch."""
        table = self.table(name)
        if not table.exists():
            raise MissingTableError(f"{table.name} does not exist at {table.root}")
        snapshot = table.snapshot()
        live_writes = [
            write
            for write in snapshot.writes
            if write.batch_id == LIVE_BATCH_ID and write.rows
        ]
        new_writes = [write for write in live_writes if write.id not in processed_parts]
        return (
            scan(self._spark, table.root, new_writes, snapshot.columns)
            if new_writes
            else None
        ), [write.id for write in live_writes]

    def versions(self, names: Iterable[str]) -> dict[str, int]:
        """The newest version number of each table, 0 for one that does not exist."""
        return {name: self.table(name).snapshot().number for name in names}


class Lake:
    """The entry point to all data the platform stores under `root`.

    The root defaults to the Spark config `spark.tillhouse.lake`, falling back to a new scratch directory.
    Tables are registered by layer, e.g. `silver.orders`. Lakes that share a catalog are namespaced by
    `database_prefix`, which defaults to the config `spark.tillhouse.databasePrefix`. The optional `gate`
    validates each snapshot and can reject it before it is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        specs: Specs = TABLES,
        *,
        database_prefix: str | None = None,
        gate: SnapshotValidator | None = None,
    ) -> None:
        self.spark, self.specs = prepare(spark), specs
        root = (
            root or spark.conf.get(LAKE_SETTING, None) or new_scratch_dir(spark, "lake")
        )
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        prefix = (
            spark.conf.get(PREFIX_SETTING, "")
            if database_prefix is None
            else database_prefix
        )
        (
            self.bronze,
            self.silver,
            self.gold,
            self.quarantine,
            self.models,
            self.streams,
        ) = (
            Layer(spark, self.files, prefix + name, f"{self.root}/{name}", gate)
            for name in ("bronze", "silver", "gold", "quarantine", "models", "streams")
        )


@dataclass(frozen=True)
class BatchFilteredSource:
    """A Bronze source filtered to the given batch IDs."""

    bronze: TableSource
    batch_ids: tuple[str, ...]

    def has(self, name: str) -> bool:
        return self.bronze.has(name)

    def read(self, name: str) -> DataFrame:
        return self.bronze.read(name).filter(col("batch_id").isin(*self.batch_ids))


@dataclass(frozen=True)
class VersionPinnedSource:
    """A source that reads selected tables of a layer at pinned versions (time travel)."""

    layer: Layer
    versions: Mapping[str, int]

    def has(self, name: str) -> bool:
        return self.versions.get(name, 0) > 0

    def read(self, name: str) -> DataFrame:
        return self.layer.table(name).read(self.versions[name])


@dataclass(frozen=True)
class TransformedSource:
    """A source that applies the `step` transformation to every table read from `source`."""

    source: TableSource
    step: Callable[[DataFrame], DataFrame]

    def has(self, name: str) -> bool:
        return self.source.has(name)

    def read(self, name: str) -> DataFrame:
        return self.step(self.source.read(name))


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by a mapping of table names to DataFrames."""

    tables: Mapping[str, DataFrame]

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        return self.tables[name]
