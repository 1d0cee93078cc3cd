"""A directory of raw Parquet exports, read in place as the Bronze layer."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from tillhouse.deliveries import FIRST_BATCH, LANDING_COLUMNS, LIVE_BATCH_ID
from tillhouse.marketplace import TABLES
from tillhouse.operators.columns import column_named, to_schema_ddl
from tillhouse.session import prepare
from tillhouse.settings import Specs, TableSpec
from tillhouse.sources.files import MICRO_BATCH_BYTES, FileSystem, to_glob_pattern


class Exports:
    """Tables stored as `<folder>/<prefix><name>.parquet`, each a single file or a directory of files.

    Fact tables have batch_id, line_no and arrived_at after their business columns; dimension tables have line_no.
    If a table declares no columns, its schema is inferred. If it has keys but no line_no, a row hash is used
    instead to keep deduplication deterministic. Callers that do not persist rows should disable `audited`: once
    the file modification time is referenced, Spark includes all file metadata in the scan even if it is unused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Specs = TABLES,
        *,
        prefix: str = "raw_",
        audited: bool = True,
    ) -> None:
        self.spark = prepare(spark)
        self.folder = folder
        self.specs = specs
        self.prefix = prefix
        self.audited = audited

    def has(self, name: str) -> bool:
        return FileSystem(self.spark, self.folder).exists(self.path(name))

    def raw(self, name: str) -> DataFrame:
        """Read the export without adding audit columns."""
        return self._reader(name).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the export with Bronze audit columns, using the file modification time as the ingestion time."""
        return self._as_bronze(name, self.raw(name))

    def live_rows(
        self, name: str, processed_parts: Collection[str]
    ) -> tuple[DataFrame | None, list[str]]:
        """Return the live rows from unprocessed files (None if no file is new) and the fingerprints of all files."""
        path = self.path(name)
        fs = FileSystem(self.spark, self.folder)
        files = fs.data_files(path, nested=True)
        new_paths = [file.path for file in files if file.stamp not in processed_parts]
        parts = [file.stamp for file in files]
        if files and not new_paths:
            return None, parts
        df = (
            self.raw(name)
            if len(new_paths) == len(files)
            else self._reader(name).option("basePath", path).parquet(*new_paths)
        )
        return self._as_bronze(name, df).filter(col("batch_id") == LIVE_BATCH_ID), parts

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the export as a stream with its declared schema, processing each file once."""
        path = self.path(name)
        if FileSystem(self.spark, self.folder).is_file(path):
            path = to_glob_pattern(path)
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
        )
        return (
            self.spark.readStream.schema(_export_schema(self.specs[name]))
            .options(**rate_limit)
            .parquet(path)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.prefix}{name}.parquet"

    def _reader(self, name: str) -> DataFrameReader:
        spec = self.specs.get(name)
        return (
            self.spark.read.schema(_export_schema(spec))
            if spec and spec.columns
            else self.spark.read
        )

    def _as_bronze(self, name: str, df: DataFrame) -> DataFrame:
        spec = self.specs.get(name)
        audit_columns = {"batch_id": lit(FIRST_BATCH)}
        if self.audited:
            audit_columns["source_file"] = lit(
                spec.source_file if spec else f"{self.prefix}{name}.parquet"
            )
            audit_columns["ingestion_timestamp"] = col(
                "_metadata.file_modification_time"
            )
        if spec and (spec.dedup_keys or spec.merge_keys or spec.aggregation):
            audit_columns["line_no"] = xxhash64(
                to_json(struct(*map(column_named, df.columns)))
            )
        return df.withColumns(
            {
                column: value
                for column, value in audit_columns.items()
                if column not in df.columns
            }
        )


def _export_schema(spec: TableSpec) -> str:
    metadata_columns = (
        {"batch_id": "string", **LANDING_COLUMNS}
        if spec.is_fact
        else {"line_no": LANDING_COLUMNS["line_no"]}
    )
    return to_schema_ddl({**spec.columns, **metadata_columns})
