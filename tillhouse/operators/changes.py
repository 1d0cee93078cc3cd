"""Compute the change set that applies incoming CDC row images to a target table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.operators.columns import all_not_null, column_named, union_by_name
from tillhouse.operators.joins import null_safe_join, null_safe_semi_join
from tillhouse.session import shuffle_partitions
from tillhouse.settings import TableSpec

# The change type column and its values.
CHANGE = "_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

COPIES_PER_TASK = 100_000


def to_change_set(inserted: DataFrame, deleted: DataFrame) -> DataFrame:
    """Union the rows to insert and delete into one change set, with the change type in `CHANGE`."""
    return union_by_name(
        [
            inserted.withColumn(CHANGE, lit(INSERT)),
            deleted.withColumn(CHANGE, lit(DELETE)),
        ]
    )


def compute_upserts(
    target: DataFrame, source: DataFrame, spec: TableSpec, *, nulls_match: bool
) -> DataFrame:
    """Return the inserts and updates that merge `source` (one row per merge key) into `target`, tagged in `CHANGE`.

    An update overwrites the entire row, including with nulls. Source rows no newer than the target are ignored, so
    replays and late-arriving data are safe. Unless `nulls_match` is set, a row with a null in its key is inserted
    rather than updated. If merge keys are not unique, one update is emitted per matching target row.

    Only the key and position columns of `target` are read.
    """
    keys = spec.merge_keys
    position = struct(*spec.position)
    match_stats = (
        null_safe_semi_join(target, source, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("_matches"),
            F.min(position).alias("_oldest"),
            F.max(position).alias("_newest"),
        )
    )
    can_match = lit(True) if nulls_match else all_not_null(keys)
    change_type = (
        when(col("_matches").isNull(), INSERT)
        .when(
            can_match & (col("_oldest") < position) & (col("_newest") <= position),
            UPDATE,
        )
        .when(~can_match & (col("_newest") < position), INSERT)
    )
    changes = (
        null_safe_join(source, match_stats, keys, "left")
        .withColumn(CHANGE, change_type)
        .dropna(subset=CHANGE)
    )
    if spec.merge_keys_repeat:
        changes = repeat_rows(
            changes, when(col(CHANGE) == UPDATE, col("_matches")).otherwise(1), "_copy"
        )
    return changes.select(*map(column_named, source.columns), CHANGE)


def repeat_rows(
    df: DataFrame, num_copies: Column, index_col: str, batch_size: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row `num_copies` times (at least once), indexed from 1. Large counts are spread across tasks."""
    batches = df.withColumn(
        "_first", explode(sequence(lit(1), num_copies, lit(batch_size)))
    )
    repartitioned = batches.repartition(
        shuffle_partitions(df.sparkSession), *map(column_named, batches.columns)
    )
    copy_indices = sequence(
        "_first", least(col("_first") + (batch_size - 1), num_copies)
    )
    return repartitioned.withColumn(index_col, explode(copy_indices)).drop("_first")
