"""Merge posting lists to count collisions between their members, pruning pairs that cannot add a new edge.

Members of the lists being merged are sorted by group and split into blocks. A task holds two blocks at a time,
regardless of list length, and emits only verified edges. The merge skips blocks within a member's own group, pairs
that fail the size filter or are already connected, and a pair's remaining coordinates as soon as it can no longer
reach the match threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

from tillhouse.llm.minhash import MinHash
from tillhouse.llm.words import concat_ranges, sums_by_text
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordered import running_totals
from tillhouse.session import shuffle_partitions

# Approximate block size in shingles. Each member adds a fixed overhead on top of its own shingle count.
BLOCK_SHINGLES = 2**17
MEMBER_SHINGLES = 256

STRIDE_COORDINATES = 32


class BlockMembers(NamedTuple):
    """The members of two blocks, with one array per field. `start` is an offset into a flat array of shingles."""

    group: np.ndarray
    block: np.ndarray
    start: np.ndarray
    size: np.ndarray
    sketch: np.ndarray


def links_within(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges (a, b) connecting groups with similar members in a merge, given rows (merge, node, group, size)."""
    weight = col("size") + MEMBER_SHINGLES
    ranked = running_totals(members, ["merge"], ["group", "node"], {"filled": weight})
    blocks = (
        ranked.withColumn("block", floor((col("filled") - weight) / BLOCK_SHINGLES))
        .groupBy("merge", "block")
        .agg(
            F.min("group").alias("low"),
            F.max("group").alias("high"),
            _collect_members("node", "group", "block"),
        )
    )
    # Pair each block with all blocks up to the one where its last group starts. The window has one row per block.
    group_start = (
        F.min("block").over(Window.partitionBy("merge", "high")).alias("begin")
    )
    later_blocks = blocks.select(
        "merge",
        "high",
        col("block").alias("later"),
        col("members").alias("own"),
        group_start,
    )
    tiles = (
        later_blocks.withColumn("block", explode(sequence(lit(0), "begin")))
        .join(blocks.drop("high"), ["merge", "block"])
        .filter("high > low")
        .selectExpr(
            "struct(merge, later, block) AS tile",
            "inline(if(later = block, own, concat(own, members)))",
        )
    )
    # Comparison costs far more than reading, so the partition count must not be derived from the input size.
    joined = skew_aware_join(tiles, shingle_sets, "node", "inner").repartition(
        shuffle_partitions(shingle_sets.sparkSession), "tile"
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.array(
                list(_generate_links(batch["members"], minhash)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    members_by_tile = joined.groupBy("tile").agg(
        _collect_members("group", "block", "shingles", "sketch")
    )
    return members_by_tile.select("members").mapInArrow(find_edges, "a long, b long")


def _collect_members(*fields: str) -> Column:
    return collect_list(struct(*fields)).alias("members")


def _generate_links(tiles: pa.Array, minhash: MinHash) -> Iterator[tuple[int, int]]:
    groups, blocks, shingle_sets, sketches = tiles.flatten().flatten()
    shingles = shingle_sets.values.to_numpy()
    set_offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
    sketches = sketches.flatten().to_numpy().reshape(-1, minhash.coordinates)
    fields = (
        groups.to_numpy(),
        blocks.to_numpy(),
        set_offsets[:-1],
        np.diff(set_offsets),
        sketches,
    )
    tile_offsets = tiles.offsets.to_numpy()
    min_matches = minhash.least_matches
    for start, end in pairwise((tile_offsets - tile_offsets[0]).tolist()):
        members = BlockMembers(*(field[start:end] for field in fields))
        pairs = _find_candidate_pairs(members, minhash.threshold, min_matches)
        yield from _find_spanning_links(members, shingles, *pairs, minhash.threshold)


def _find_candidate_pairs(
    members: BlockMembers, threshold: float, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair later-block members with lower-group members of the earlier block, filtering on size and sketch matches."""
    later, earlier = (
        np.flatnonzero(members.block == block)
        for block in (members.block.max(), members.block.min())
    )
    later_sizes = members.size[later, None]
    earlier_sizes = members.size[earlier]
    passes_size_filter = (
        np.minimum(later_sizes, earlier_sizes) / np.maximum(later_sizes, earlier_sizes)
        >= threshold
    )
    rows, columns = np.nonzero(
        passes_size_filter & (members.group[later, None] > members.group[earlier])
    )
    a, b = later[rows], earlier[columns]

    num_coordinates = members.sketch.shape[1]
    max_matches = np.full(len(a), num_coordinates)
    for start in range(0, num_coordinates, STRIDE_COORDINATES):
        sketch_slice = members.sketch[:, start : start + STRIDE_COORDINATES]
        max_matches -= np.count_nonzero(sketch_slice[a] != sketch_slice[b], axis=1)
        is_candidate = max_matches >= min_matches
        a = a[is_candidate]
        b = b[is_candidate]
        max_matches = max_matches[is_candidate]
    return a, b


def _find_spanning_links(
    members: BlockMembers,
    shingles: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Verify pairs (sorted by `a`) by exact Jaccard similarity and yield a spanning forest over their groups."""
    groups = members.group.copy()
    for start, end in pairwise([*np.flatnonzero(np.diff(a, prepend=-1)), len(a)]):
        probe, candidates = a[start], b[start:end]
        candidates = candidates[groups[candidates] != groups[probe]]
        probe_shingles = shingles[members.start[probe] :][: members.size[probe]]
        sizes = members.size[candidates]
        candidate_shingles = shingles[concat_ranges(members.start[candidates], sizes)]
        positions = np.searchsorted(
            probe_shingles.view(np.uint64), candidate_shingles.view(np.uint64)
        )
        overlaps = sums_by_text(
            probe_shingles.take(positions, mode="clip") == candidate_shingles, sizes
        )
        for group in set(
            groups[
                candidates[
                    overlaps / (len(probe_shingles) + sizes - overlaps) >= threshold
                ]
            ].tolist()
        ):
            yield groups[probe], group
            groups[groups == group] = groups[probe]
