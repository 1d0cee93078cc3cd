"""Join helpers that handle skewed and null join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.operators.columns import quoted
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.operators.rules import apply_rules
from tillhouse.session import broadcasts_allowed, shuffle_partitions
from tillhouse.settings import Lookup, Rule

BROADCAST_BYTES = 64 * 2**20

# In a many-to-many join, a key with more rows than this on either side is salted across several tasks.
ROWS_PER_BLOCK = 256


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the caller-measured size is within the threshold and the session allows broadcasts."""
    return broadcast(df) if may_broadcast(df.sparkSession, size_bytes) else df


def may_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size is small enough to broadcast and broadcasts are enabled."""
    return size_bytes <= BROADCAST_BYTES and broadcasts_allowed(spark)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` (many rows per key) to `lookup_df` (few rows per key) so that Spark can split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. A table
    just reduced to one row per key is already partitioned by that key and would be joined without one, sending
    all rows of a hot key to a single task. Rewriting its join key as `greatest(key, key)` forces a shuffle on
    that side. Unless a key was split, grouping the result by the join key needs no further shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on both sides. Each input is read twice.

    AQE detects skew by input size, but here it is the output that is large. Each side of a hot key is therefore
    split into salt buckets, and each pair of buckets is joined as a separate tile. Other keys are not replicated.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    sides = {"_left": left, "_right": right}
    num_buckets = least(ceil(count("*") / ROWS_PER_BLOCK), lit(num_partitions))
    left_buckets, right_buckets = (
        df.groupBy(*keys).agg(num_buckets.alias(side)) for side, df in sides.items()
    )
    hot_keys = left_buckets.join(right_buckets, list(keys)).filter("_left * _right > 1")

    def add_salt(side: str, other_side: str) -> DataFrame:
        df = skew_aware_join(sides[side], hot_keys, keys).fillna(1, list(sides))
        df = df.withColumn(side, pmod(xxhash64(*sides[side].columns), col(side)))
        df = df.withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
        return df.repartition(num_partitions, *keys, *sides)

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `left`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left semi join, using a Bloom filter to reduce the shuffle. Reads `right` twice."""
    return null_safe_join(
        BloomFilter.of(right, keys).passing(left),
        right.select(*keys),
        keys,
        "left_semi",
    )


def apply_lookup(df: DataFrame, lookup_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Apply a configured lookup. If both sides have the same non-key column, keep the one from `df`."""
    new_columns = [name for name in lookup_df.columns if name not in df.columns]
    joined = skew_aware_join(
        df,
        lookup_df.select(*lookup.on, *map(quoted, new_columns)),
        lookup.on,
        lookup.how,
    )
    reordered = joined.select(
        *(
            quoted(name)
            for name in (*df.columns, *new_columns)
            if name in joined.columns
        )
    )
    return apply_rules(
        reordered,
        [Rule(name, "fill_null", default=value) for name, value in lookup.fill.items()],
    )
