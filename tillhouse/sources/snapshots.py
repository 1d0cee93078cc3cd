"""Table snapshots: the Parquet directories that make up a table version, readable as a DataFrame or a SQL view."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.changes import CHANGE, DELETE, INSERT
from tillhouse.operators.columns import quoted, to_schema_ddl, union_by_name
from tillhouse.operators.joins import broadcast_if_small, null_safe_join, may_broadcast
from tillhouse.operators.key_filter import BloomFilter

# Each change record stores its change type and the table version that committed it.
CHANGE_COLUMNS = {CHANGE: "string", "_version": "int"}


@dataclass(frozen=True)
class Write:
    """The output files of one Spark write. Writes with the same columns are partitions of a shared `folder`."""

    folder: str
    id: str
    batch_id: str | None
    columns: list[str]
    rows: int = 0
    files: int = 0
    bytes: int = 0

    @property
    def path(self) -> str:
        batch_partition = f"/batch_id={self.batch_id}" if self.batch_id else ""
        return f"{self.folder}{batch_partition}/_write={self.id}"


@dataclass(frozen=True)
class Snapshot:
    """A table version: the base rows in `writes`, merged on read by `keys` with the change records in `changes`.

    `marks` is commit metadata in which jobs track their progress. It is committed atomically with the data,
    so the two stay consistent after a crash. `step` holds the changes since the previous version, if this
    version was produced by applying changes. `replaced_bytes` is the measured size of the updated and deleted
    keys; while it is small, the keys are broadcast and reading the table needs no shuffle.
    """

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    rows: int = 0
    writes: list[Write] = field(default_factory=list)
    changes: list[Write] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    replaced_bytes: int = 0
    step: list[Write] | None = None
    marks: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        fields = json.loads(text)
        for name in ("writes", "changes", "step"):
            if fields[name] is not None:
                fields[name] = [Write(**write) for write in fields[name]]
        return cls(**fields)

    @property
    def hidden_columns(self) -> list[str]:
        """Internal columns used by the writer and hidden from readers."""
        return [name for name in self.columns if name.startswith("_")]

    def read(
        self, spark: SparkSession, root: str, *, in_place: bool = False
    ) -> DataFrame:
        """Read this snapshot of the table at `root`, including hidden columns.

        If the replaced keys are too large to broadcast, `in_place` scans the table twice to avoid a full shuffle.
        """
        base_df = scan(spark, root, self.writes, self.columns)
        if not self.changes:
            return base_df
        changes = scan(spark, root, self.changes, self.columns | CHANGE_COLUMNS)
        row_versions = union_by_name(
            [
                base_df.withColumn("_version", lit(0)),
                changes.filter(col(CHANGE) != DELETE).drop(CHANGE),
            ]
        )
        updates_and_deletes = changes.filter(col(CHANGE) != INSERT)
        unchanged_dfs = []
        if in_place and not may_broadcast(spark, self.replaced_bytes):
            bloom_filter = BloomFilter.of(updates_and_deletes, self.keys)
            row_versions, unchanged_dfs = bloom_filter.passing(row_versions), [
                bloom_filter.rejected(row_versions)
            ]
        replaced_keys = updates_and_deletes.groupBy(*self.keys).agg(
            F.max("_version").alias("_since")
        )
        replaced_keys = broadcast_if_small(replaced_keys, self.replaced_bytes)
        current_df = null_safe_join(
            row_versions, replaced_keys, self.keys, "left"
        ).filter("_version >= coalesce(_since, 0)")
        return union_by_name([current_df, *unchanged_dfs]).drop("_version", "_since")

    def view_text(self, spark: SparkSession, root: str) -> str:
        """Build the SQL for a catalog view that returns the same rows as `read`, without hidden columns."""
        select_list = ", ".join(
            f"images.{quoted(name)}"
            for name in self.columns
            if name not in self.hidden_columns
        )
        base_sql = _build_scan_sql(root, self.writes, self.columns)
        if not self.changes:
            return f"SELECT {select_list} FROM ({base_sql}) images"
        keys = [quoted(key) for key in self.keys]
        hint = (
            "/*+ BROADCAST(replaced) */"
            if may_broadcast(spark, self.replaced_bytes)
            else ""
        )
        return f"""
            WITH changes AS ({_build_scan_sql(root, self.changes, self.columns | CHANGE_COLUMNS)})
            SELECT {hint} {select_list}
            FROM (SELECT *, 0 AS _version FROM ({base_sql})
                  UNION ALL SELECT * EXCEPT ({CHANGE}) FROM changes WHERE {CHANGE} <> '{DELETE}') images
            LEFT JOIN (SELECT {", ".join(keys)}, max(_version) AS _since
                       FROM changes WHERE {CHANGE} <> '{INSERT}' GROUP BY ALL) replaced
              ON {" AND ".join(f"images.{key} <=> replaced.{key}" for key in keys)}
            WHERE _version >= coalesce(_since, 0)"""


def scan(
    spark: SparkSession, root: str, writes: Iterable[Write], columns: dict[str, str]
) -> DataFrame:
    """Read the given writes with a common schema, filling missing columns with nulls."""
    scans = (
        spark.read.schema(to_schema_ddl(columns))
        .option("basePath", f"{root}/{folder}")
        .parquet(*(f"{root}/{write.path}" for write in group))
        for folder, group in _group_by_folder(writes).items()
    )
    return union_by_name(scans).selectExpr(*map(quoted, columns))


def _build_scan_sql(root: str, writes: Iterable[Write], columns: dict[str, str]) -> str:
    """Build the SQL equivalent of `scan`. Explicit write paths avoid listing files from other versions."""
    selects = []
    for folder, group in _group_by_folder(writes).items():
        select_list = ", ".join(
            (
                quoted(name)
                if name in group[0].columns
                else f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            )
            for name, data_type in columns.items()
        )
        path_glob = quoted(f"{root}/{{{','.join(write.path for write in group)}}}")
        base_path = f"{root}/{folder}".replace("\\", "\\\\").replace("'", "\\'")
        selects.append(
            f"SELECT {select_list} FROM parquet.{path_glob} WITH ('basePath' = '{base_path}')"
        )
    return " UNION ALL ".join(selects)


def _group_by_folder(writes: Iterable[Write]) -> dict[str, list[Write]]:
    groups = defaultdict(list)
    for write in writes:
        groups[write.folder].append(write)
    return groups
