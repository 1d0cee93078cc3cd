"""Shuffle a corpus into shards with a two-pass external shuffle, using only built-in Spark functions.

The first pass assigns records to buckets by a seeded hash, and the second runs a Fisher-Yates shuffle within each
bucket. Concatenating the buckets gives a uniformly random permutation of the corpus (Sanders, 1998), which is then
split into equal-sized shards. Records cross the network only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    concat,
    expr,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.documents import let
from tillhouse.operators.changes import repeat_rows
from tillhouse.operators.ordered import running_totals
from tillhouse.session import materialize, shuffle_partitions

BUCKET_BYTES = 64 * 2**20
# Per-record overhead, excluding the text, while a bucket is being shuffled.
RECORD_BYTES = 256
# Keeps parallelism high even when the corpus would fit in fewer buckets.
MIN_BUCKETS = 64

ADDED_COLUMNS = ("shard", "bucket", "slot")


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each row's `shard`, shuffle `bucket` and `slot` (its contiguous, zero-based index within the shard).

    Shard row counts differ by at most one; with fewer rows than shards, some shards are empty. The order depends
    on the seed, ids and texts, not on the input partitioning. Every row gets its own slot, including duplicate
    rows and rows with nulls.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    records, key_stats = _with_shuffle_keys(docs, seed, bucket_bytes)
    total_rows, total_bytes = (
        total or 0 for total in key_stats.agg(F.sum("rows"), F.sum("bytes")).first()
    )
    num_buckets = max(MIN_BUCKETS, math.ceil(total_bytes / bucket_bytes))
    bucket = pmod("ticket", lit(num_buckets)).cast("int").alias("bucket")

    bucket_counts = key_stats.groupBy(bucket).agg(
        F.sum("rows").cast("int").alias("rows")
    )
    permutation = fisher_yates(
        col("rows"), lambda step: pmod(xxhash64(lit(seed), "bucket", step), step + 1)
    )
    buckets = running_totals(
        bucket_counts, [], ["bucket"], {"end": col("rows")}
    ).select(
        "bucket", (col("end") - col("rows")).alias("start"), permutation.alias("places")
    )

    # Assign buckets to partitions round-robin: hash partitioning would give some several buckets and others none.
    num_partitions = min(
        num_buckets, max(MIN_BUCKETS, shuffle_partitions(docs.sparkSession))
    )
    records, buckets = (
        df.repartitionById(num_partitions, "bucket")
        for df in (records.select("*", bucket), buckets)
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("ticket")) - 1
    )
    indexed = records.withColumn("arrival", index_in_bucket)
    # Force a sort-merge join: Spark estimates each `places` array at a few bytes and would broadcast an int per record.
    shuffled = indexed.join(buckets.hint("merge"), "bucket").withColumn(
        "position", expr("start + places[arrival]")
    )
    sharded = shuffled.withColumn(
        "shard", expr(f"int(position * {num_shards} div {max(total_rows, 1)})")
    )
    slot = expr(
        f"position - (shard * {total_rows}L + {num_shards - 1}) div {num_shards}"
    )
    input_cols = (
        col("record")[name].alias(name) for name in docs.drop(*ADDED_COLUMNS).columns
    )
    return sharded.select(*input_cols, "shard", "bucket", slot.alias("slot"))


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the shuffled rows to a new directory, partitioned as `shard=N/bucket=M`, and read them back.

    Reading a shard's buckets sequentially in ascending order yields its rows in slot order.
    """
    shuffled = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions(*ADDED_COLUMNS).write.partitionBy(
        "shard", "bucket"
    ).parquet(output_dir)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(output_dir)


def fisher_yates(count: Column, random_index: Callable[[Column], Column]) -> Column:
    """Return the final position of each of `count` records under an inside-out Fisher-Yates shuffle.

    At step i, record i takes position `random_index(i)`, in [0, i], and displaces the previous occupant to
    position i. Spark cannot swap array elements, so the displacements are traced instead (Shun et al., 2015).
    Each position gets one placement from a displacement and one from every step that selects it. Sorting the
    placements by position and step links each to the displacement that ends it, and pointer jumping follows the
    links to the final position. This gives the same result as swapping, in O(n log n) operations.
    """
    steps = sequence(lit(0), count - 1)

    def make_placement(position: Column, step: Column, placement_id: Column) -> Column:
        return struct(
            position.cast("int").alias("place"),
            step.alias("step"),
            placement_id.alias("number"),
        )

    def find_successors(placements: Column) -> Column:
        def link_to_successor(current: Column, index: Column) -> Column:
            following = get(placements, index + 1)
            successor = when(
                following["place"] == current["place"], following["step"]
            ).otherwise(current["number"])
            return struct(current["number"].alias("number"), successor.alias("onward"))

        return sort_array(transform(placements, link_to_successor))["onward"]

    displacements = transform(steps, lambda step: make_placement(step, step, step))
    insertions = transform(
        steps, lambda step: make_placement(random_index(step), step, count + step)
    )
    final_placements = aggregate(
        sequence(lit(0), ceil(log2(count))),
        let(sort_array(concat(displacements, insertions)), find_successors),
        lambda successors, _: transform(
            successors, lambda pointer: successors[pointer]
        ),
    )
    return transform(
        F.slice(final_placements, count + 1, count),
        lambda pointer: when(pointer < count, pointer).otherwise(
            random_index(pointer - count).cast("int")
        ),
    )


def _with_shuffle_keys(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows as `record` structs with a shuffle key (`ticket`), plus the `rows` and `bytes` per key.

    Duplicate rows hash to the same key. If they would overflow a bucket, they are salted with a copy number.
    """
    records = docs.select(
        struct("*").alias("record"),
        xxhash64(lit(seed), "doc_id", "text").alias("ticket"),
    )
    key_stats = _shuffle_key_stats(records)
    hot_keys = key_stats.filter((col("rows") > 1) & (col("bytes") > bucket_bytes))
    if hot_keys.isEmpty():
        return records, key_stats
    duplicate_counts = (
        records.join(hot_keys, "ticket", "left_semi").groupBy("record").count()
    )
    numbered_copies = repeat_rows(duplicate_counts, col("count"), "copy")
    salted = numbered_copies.select(
        "record", xxhash64(lit(seed), to_json("record"), "copy").alias("ticket")
    )
    records = records.join(hot_keys, "ticket", "left_anti").unionByName(salted)
    return records, _shuffle_key_stats(records)


def _shuffle_key_stats(records: DataFrame) -> DataFrame:
    record_size = zeroifnull(octet_length("record.text")) + RECORD_BYTES
    return materialize(
        records.groupBy("ticket").agg(
            F.count("*").alias("rows"), F.sum(record_size).alias("bytes")
        )
    )
