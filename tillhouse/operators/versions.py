"""Deduplication of record versions across batches to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    lead,
    min_by,
    row_number,
    struct,
)

from tillhouse.deliveries import POSITION_COLUMNS
from tillhouse.operators.columns import alias_columns, union_by_name
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.settings import Aggregation


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key in the given order, numbered from 1 in `rank_col`.

    Spark plans this as a window group limit on both sides of the shuffle: each task sends at most `n` rows per
    key, so a hot key's rows are never all shuffled to one partition. Unlike aggregating over a struct of the
    whole row, this also lets Spark prune the columns that the caller does not use.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def latest(
    rows: DataFrame, keys: Sequence[str], position: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return the latest full record per key in arrival order. Null is treated as a regular key value."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in position], 1, "_rank"
    ).drop("_rank")


def latest_in_place(
    rows: DataFrame, keys: Sequence[str], position: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Deduplicate stored rows with mostly unique keys like `latest`, trading three scans for a much smaller shuffle.

    A Bloom filter on the key hashes identifies possible duplicates, and only those rows are shuffled by key.
    The rest stay in arrival order, which also compresses best.
    """
    duplicate_filter = BloomFilter.of_groups(rows, keys, count("*") > 1)
    return union_by_name(
        [
            duplicate_filter.rejected(rows),
            latest(duplicate_filter.passing(rows), keys, position),
        ]
    )


def get_earliest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest full record per key in arrival order."""
    return top_n_per_key(rows, keys, POSITION_COLUMNS, 1, "_rank").drop("_rank")


def get_latest_per_batch(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key and batch, with the next batch containing that key as `replaced_by`."""
    # Each window partition has at most one row per batch.
    next_batch_id = lead("batch_id").over(Window.partitionBy(*keys).orderBy("batch_id"))
    return latest(rows, [*keys, "batch_id"]).withColumn("replaced_by", next_batch_id)


def aggregate(
    rows: DataFrame, aggregation: Aggregation, keep_position: bool = False
) -> DataFrame:
    """Apply a configured aggregation. 'first' takes the value from the earliest row to arrive, even if it is null.

    With `keep_position`, each group also gets the position of its last row, so `latest` can be applied afterwards.
    """
    position = struct(*POSITION_COLUMNS)
    measures = {
        column: (
            min_by(column, position)
            if function == "first"
            else call_function(function, column)
        )
        for column, function in aggregation.measures.items()
    }
    if keep_position:
        measures |= {
            name: F.max(position)[name]
            for name in POSITION_COLUMNS
            if name not in aggregation.group_by
        }
    return rows.groupBy(*aggregation.group_by).agg(*alias_columns(measures))
