"""Exact set-overlap join that avoids comparing all pairs, e.g. for products that share baskets or buyers.

Two sets can only qualify if they share an element, so a self-join on element yields their overlap. That is cheap
for infrequent elements but quadratic for a frequent one, such as an order containing half the catalogue. Each set
therefore excludes a suffix of its most frequent elements, shorter than its minimum overlap. Every qualifying pair
still shares an element in both prefixes (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), and suffixes
are looked up only for candidate pairs. A very large basket thus costs one probe per candidate and yields no pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.columns import union_by_name
from tillhouse.operators.joins import tiled_join, skew_aware_join
from tillhouse.session import materialize, materialize_and_count, shuffle_partitions

# An element that appears in more sets than this is considered frequent.
CROWD = 256

# Maps a set's size to its minimum required overlap with another set; null excludes the set.
MinOverlapFunction = Callable[[Column], Column]


def find_overlapping_sets(
    members: DataFrame, min_overlap: MinOverlapFunction, freq_threshold: int = CROWD
) -> DataFrame:
    """Find all pairs set_a < set_b whose overlap is at least `min_overlap(size)` for both set sizes.

    `members` must hold distinct, non-null (set, element) rows and is read several times. The result includes
    every qualifying pair, with its exact overlap in `shared` and the set sizes in `size_a` and `size_b`.
    """
    frequencies = members.groupBy("element").agg(count("*").alias("popularity"))
    frequent_elements, frequent_count = materialize_and_count(
        frequencies.filter(col("popularity") > freq_threshold)
    )
    members = skew_aware_join(members, frequent_elements, "element")
    set_stats = materialize(_compute_set_stats(members, min_overlap))
    enriched = skew_aware_join(members, set_stats, "set", "inner").drop("set")

    infrequent = enriched.filter("popularity IS NULL").withColumns(
        {"tile": lit(0), "side": lit(0)}
    )
    if frequent_count:
        frequent = materialize(enriched.filter("popularity IS NOT NULL"))
        frequent = frequent.withColumn(
            "held", (col("popularity") >= col("held_from")).eqNullSafe(True)
        )
        candidates = _find_candidate_pairs(
            union_by_name(
                [infrequent, _assign_tiles(frequent.filter("NOT held"), freq_threshold)]
            )
        )
        pairs = _add_suffix_overlap(materialize(candidates), frequent)
    else:
        pairs = _find_candidate_pairs(infrequent)
    return _with_set_names(pairs.filter("shared >= needed"), set_stats)


def _compute_set_stats(
    members: DataFrame, min_overlap: MinOverlapFunction
) -> DataFrame:
    """Return one row of statistics for each set that can qualify.

    Each row has the set's `size`, minimum overlap (`needed`), number of frequent elements (`crowded`), the
    frequency at which its suffix starts (`held_from`), and a surrogate `id` that keeps the many pair rows narrow.
    """
    # The windows process one row per distinct frequency, and n memberships allow fewer than sqrt(2n) of those.
    set_window = Window.partitionBy("set")
    histogram = (
        members.groupBy("set", "popularity")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn(
            "from_the_top", F.sum("count").over(set_window.orderBy(desc("popularity")))
        )
        .withColumn("needed", min_overlap(col("size")))
        .filter("size >= needed")
    )
    set_stats = histogram.groupBy("set", "size", "needed").agg(
        F.sum(when(col("popularity").isNotNull(), col("count")).otherwise(0)).alias(
            "crowded"
        ),
        F.min(when(col("from_the_top") < col("needed"), col("popularity"))).alias(
            "held_from"
        ),
    )
    return set_stats.withColumn("id", monotonically_increasing_id())


def _assign_tiles(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Split the sets of each frequent prefix element into blocks, and assign a `tile` to each pair of blocks.

    The two blocks of a tile have `side` -1 and 1; a block paired with itself has side 0.
    """
    block_counts = prefixes.groupBy("element").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block = pmod(xxhash64("id"), "blocks")
    other_block = col("other_block")
    return (
        skew_aware_join(prefixes, block_counts, "element", "inner")
        .withColumn("other_block", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn(
            "tile",
            least(block, other_block) * col("blocks") + greatest(block, other_block),
        )
        .withColumn("side", signum(block - other_block).cast("int"))
    )


def _find_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return the pairs id_a < id_b that can still qualify, with their prefix overlap in `shared`."""
    join_keys = ["element", "tile"]
    # The join output is far larger than its input, so the partition count must not be derived from the input size.
    join_input = prefixes.select(*join_keys, "id", "side", "size", "needed", "crowded")
    join_input = join_input.repartition(
        shuffle_partitions(prefixes.sparkSession), *join_keys
    )
    return (
        join_input.alias("a")
        .join(join_input.alias("b"), join_keys)
        .filter(
            "a.id < b.id AND a.side + b.side = 0 AND least(a.size, b.size) >= greatest(a.needed, b.needed)"
        )
        .groupBy(
            col("a.id").alias("id_a"),
            col("b.id").alias("id_b"),
            greatest("a.needed", "b.needed").alias("needed"),
            least("a.crowded", "b.crowded").alias("unsure"),
        )
        .agg(count("*").alias("shared"))
        .filter("shared + unsure >= needed")
    )


def _add_suffix_overlap(pairs: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add to `shared` the number of common elements that are in the suffix of either set."""
    directed_pairs = pairs.filter("unsure > 0").selectExpr(
        "id_a", "id_b", "stack(2, id_a, id_b, id_b, id_a) AS (holder, partner)"
    )
    suffixes = frequent.filter("held").selectExpr("id AS holder", "element")
    partner_elements = frequent.selectExpr(
        "id AS partner", "element", "held AS both_hold"
    )
    probes = tiled_join(directed_pairs, suffixes, ["holder"])
    matches = probes.join(partner_elements, ["partner", "element"]).filter(
        "NOT both_hold OR holder = id_a"
    )
    with_counts = pairs.join(
        matches.groupBy("id_a", "id_b").count(), ["id_a", "id_b"], "left"
    )
    return with_counts.withColumn("shared", col("shared") + zeroifnull("count"))


def _with_set_names(pairs: DataFrame, set_stats: DataFrame) -> DataFrame:
    for side in "ab":
        names = set_stats.select(
            col("id").alias(f"id_{side}"), struct("set", "size").alias(side)
        )
        pairs = skew_aware_join(pairs, names, f"id_{side}", "inner")
    ordered = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "shared")
    return ordered.selectExpr(
        "a.set AS set_a",
        "b.set AS set_b",
        "shared",
        "a.size AS size_a",
        "b.size AS size_b",
    )
