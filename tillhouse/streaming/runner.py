"""Shared streaming helpers for starting queries, unioning streams, deduplication and idempotent writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.columns import union_by_name
from tillhouse.plans.upkeep import compact_if_needed
from tillhouse.session import temporary_copy
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. After a crash, Spark replays the same rows with the same batch number."""

    rows: DataFrame
    query_id: str
    number: int

    @property
    def marks(self) -> dict[str, int]:
        """Commit metadata for an idempotent write, used by `is_in` to detect a replay."""
        return {self.query_id: self.number}

    def is_in(self, table: Table) -> bool:
        return table.mark(self.query_id, -1) >= self.number

    def append_once(
        self, table: Table, rows: DataFrame, batch_id: str | None = None
    ) -> None:
        """Append `rows` derived from this micro-batch, unless a previous attempt already committed them."""
        if self.is_in(table):
            self.discard()
        else:
            table.append(rows, batch_id=batch_id, marks=self.marks)
            compact_if_needed(table)

    def discard(self) -> None:
        """Write the rows to the noop sink, since a stateful query only commits state when its output is computed."""
        self.rows.write.format("noop").mode("append").save()


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, resuming from the lake's checkpoint called `name`."""

    def process_batch(rows: DataFrame, batch_number: int) -> None:
        handler(
            MicroBatch(
                rows,
                lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_number,
            )
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{lake.root}/checkpoints/{name}"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams, one struct column each, so they share a checkpoint and their tables have a single writer."""
    return union_by_name(
        df.select(struct(*df.columns).alias(name)) for name, df in streams.items()
    )


@contextmanager
def separate(lake: Lake, rows: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Split a micro-batch from `union_streams` into one DataFrame per stream, reading the sources only once.

    The DataFrames use the lake's session, because a stateful query's session has adaptive query execution (AQE)
    disabled and would not optimise skewed joins.
    """
    with temporary_copy(rows, lake.spark) as staged_df:
        yield {
            name: staged_df.filter(col(name).isNotNull()).select(f"{name}.*")
            for name in staged_df.columns
        }


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to one task. An aggregation keeps the same state but
    combines duplicates before the shuffle. In a stream, `current_timestamp` is the micro-batch timestamp and stays
    the same on replay, so a row is new if its first-seen and last-seen timestamps are equal.
    """
    grouped = stream_df.withColumn("_seen", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
