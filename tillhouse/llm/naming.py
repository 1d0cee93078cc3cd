"""Assign a unique integer ID to each distinct value by sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillhouse.session import materialize, shuffle_partitions

# A value is salted across tasks if its row count exceeds both this and the average rows per task / SPLITS_PER_TASK.
CROWD = 64
SPLITS_PER_TASK = 8


def assign_value_ids(df: DataFrame) -> DataFrame:
    """Materialize the rows with `value` replaced by an integer ID, `name`. Rows are identified by `key` and `position`.

    Values are shuffled once and sorted, and each run of equal values takes the ID of its first row. Hashes only
    determine partitioning: two IDs are equal only if the values themselves are. A skewed value is salted into
    several splits, whose first rows are then compared to choose one canonical ID.
    """
    passthrough_cols = df.drop("value").columns
    skewed_values = _find_skewed_values(df)
    if skewed_values is None:
        return materialize(
            _assign_run_ids(df.withColumn("share", lit(0))).select(
                *passthrough_cols, "name"
            )
        )

    with_split_counts = df.join(
        broadcast(skewed_values), xxhash64("value") == col("value_hash"), "left"
    )
    runs = _assign_run_ids(
        with_split_counts.withColumn(
            "share", pmod(xxhash64("key", "position"), col("shares"))
        )
    )
    representative = when(col("share").isNotNull() & (col("in_run") == 1), col("value"))
    with_ids = materialize(
        runs.select(*passthrough_cols, "name", representative.alias("value"))
    )
    canonical_ids = with_ids.dropna(subset="value").select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("one")
    )
    return with_ids.join(broadcast(canonical_ids), "name", "left").select(
        *passthrough_cols, coalesce("one", "name").alias("name")
    )


def _find_skewed_values(df: DataFrame) -> DataFrame | None:
    """Return each skewed value's `value_hash` and number of splits (`shares`), or None if there is no skew.

    The total number of splits is at most twice `SPLITS_PER_TASK` per task, which bounds the broadcast sizes.
    """
    observation = Observation()
    counts = df.groupBy(xxhash64("value").alias("value_hash")).count()
    observed = counts.observe(
        observation, F.sum("count").alias("rows"), F.max("count").alias("most")
    )
    frequent = materialize(observed.filter(col("count") > CROWD))
    split_size = max(
        CROWD,
        (observation.get["rows"] or 0)
        / (SPLITS_PER_TASK * shuffle_partitions(df.sparkSession)),
    )
    if (observation.get["most"] or 0) <= split_size:
        return None
    return frequent.filter(col("count") > split_size).select(
        "value_hash", ceil(col("count") / split_size).alias("shares")
    )


def _assign_run_ids(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("value", "share").orderBy("key", "position")
    )
    return df.withColumn("in_run", row_number).withColumn(
        "name", monotonically_increasing_id() - col("in_run") + 1
    )
