"""Track the latest version of each key in streaming state to avoid scanning target tables in every micro-batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tillhouse.operators.changes import CHANGE, INSERT, UPDATE
from tillhouse.operators.columns import column_named, union_by_name
from tillhouse.plans.merge import MIRRORED_BY, upsert
from tillhouse.plans.upkeep import compact_if_needed
from tillhouse.settings import Specs, TableSpec
from tillhouse.sources.lake import Lake
from tillhouse.streaming.runner import MicroBatch


def filter_newer_versions(
    streams: Mapping[str, DataFrame], specs: Specs, seed_df: DataFrame | None = None
) -> DataFrame:
    """Return rows newer than any seen so far for their merge key, as one stream in the `union_streams` format.

    `CHANGE` marks each row as an insert or an update. Versions are partially aggregated before the shuffle, and
    duplicates of the latest row are not re-emitted. `seed_df` is a stream of existing versions that seeds the state.
    """
    # current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    batch_time = unix_micros(current_timestamp())
    versions = [
        df.select(
            *_version(name, specs[name], batch_time),
            struct(*map(column_named, df.columns)).alias(name),
        )
        for name, df in streams.items()
    ]
    ordering = struct(
        *(f"{name}_position" for name in streams), (-col("seen")).alias("age")
    )
    grouped = union_by_name(
        versions if seed_df is None else [*versions, seed_df]
    ).groupBy(*(f"{name}_key" for name in streams))
    latest_df = grouped.agg(
        max_by(struct("seen", *streams), ordering).alias("winner"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    change_type = when(col("first_seen") == col("last_seen"), INSERT).otherwise(UPDATE)
    changed_df = latest_df.filter("winner.seen = last_seen AND last_seen > 0")
    return changed_df.select(
        *(
            col("winner")[name].withField(CHANGE, change_type).alias(name)
            for name in streams
        )
    )


@dataclass(frozen=True)
class SilverChangeStream:
    """A stream of `changes` to Silver tables, with state seeded from the keys in the given table `versions`."""

    lake: Lake
    specs: Specs
    changes: DataFrame
    versions: Mapping[str, int]

    @classmethod
    def of(
        cls, lake: Lake, job_name: str, streams: Mapping[str, DataFrame], specs: Specs
    ) -> SilverChangeStream:
        """Build a change stream from cleaned `streams`. Existing Silver keys are read only on the job's first run."""
        seed_table = lake.streams.table(job_name)
        if not seed_table.exists():
            versions = lake.silver.versions(streams)
            key_dfs = [
                lake.silver.read(name).select(*_version(name, specs[name], lit(0)))
                for name in streams
                if versions[name]
            ]
            seed_table.replace(
                union_by_name(
                    [lake.spark.range(0, numPartitions=1).toDF("seen"), *key_dfs]
                ),
                marks=versions,
            )
        snapshot = seed_table.snapshot()
        seed_df = lake.spark.readStream.schema(seed_table.read().schema).parquet(
            f"{seed_table.root}/{snapshot.writes[0].path}"
        )
        return cls(
            lake,
            specs,
            filter_newer_versions(streams, specs, seed_df if snapshot.rows else None),
            snapshot.marks,
        )

    def store(self, batch: MicroBatch, name: str, changes_df: DataFrame) -> None:
        """Commit a micro-batch's changes to one table, unless a previous attempt already committed them.

        Falls back to an upsert against the stored keys if another job has written to the table or its merge keys
        are not unique.
        """
        table = self.lake.silver.table(name)
        spec = self.specs[name]
        if batch.is_in(table):
            return
        is_at_seed_version = (
            batch.number == 0 and table.snapshot().number == self.versions[name]
        )
        marks = batch.marks | {MIRRORED_BY: batch.query_id}
        if spec.merge_keys_repeat or not (
            is_at_seed_version or table.mark(MIRRORED_BY) == batch.query_id
        ):
            upsert(table, changes_df.drop(CHANGE), spec, batch.marks)
        elif table.exists():
            table.apply(changes_df, spec.merge_keys, marks=marks)
            compact_if_needed(table)
        else:
            table.replace(changes_df.drop(CHANGE), marks=marks)


def _version(name: str, spec: TableSpec, seen_at: Column) -> list[Column]:
    key = struct(*spec.merge_keys)
    position = struct(*spec.position)
    return [
        key.alias(f"{name}_key"),
        position.alias(f"{name}_position"),
        seen_at.cast("bigint").alias("seen"),
    ]
