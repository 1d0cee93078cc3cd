"""Exact geospatial radius counts and nearest-neighbour search without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.geo import AXES, arc_to_chord_km, length, chord_to_arc_km
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.columns import alias_columns
from tillhouse.session import materialize, materialize_and_count, shuffle_partitions

# Edge lengths of nested grid cells, from the octants of the globe down to a few millimetres.
CELL_KM = tuple(8192 / 4**level for level in range(17))

# Cells are subdivided until none holds more distinct sites than this.
SITES_PER_CELL = 256

# Prevents rounding errors in the distance bounds from pruning the nearest site.
TOLERANCE_KM = 1e-6


def count_and_nearest(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Return each point's total site weight within the radius (`nearby`) and nearest-site distance (`nearest_km`).

    `points` has columns (id, position) and `sites` has (position, weight). Sites are indexed in a hierarchical
    grid with a weight and bounding box per cell, which is traversed level by level for all points together.
    A cell entirely within the radius is counted as a whole, and a cell is expanded only if it crosses the radius
    boundary or may contain the nearest site. Each point therefore visits only a few cells even in dense areas,
    and the nearest site is found at any distance.
    """
    sites, site_count = materialize_and_count(
        sites.groupBy("position").agg(F.sum("weight").alias("weight"))
    )
    if not site_count:
        return points.selectExpr("id", "0L AS nearby", "double(NULL) AS nearest_km")
    cells = materialize(_build_cell_index(sites))
    max_dense_level = (
        cells.filter(col("sites") > sites_per_cell).agg(F.max("level")).first()[0]
    )
    depth = 0 if max_dense_level is None else min(max_dense_level + 1, len(CELL_KM) - 1)

    octants = array(
        *(
            _cell_id(*(lit(-(octant >> bit & 1)) for bit in range(3)))
            for octant in range(8)
        )
    )
    # Each point fans out into many rows, so the partition count must not be derived from the input size.
    partitioned = points.repartition(shuffle_partitions(points.sparkSession), "id")
    frontier = partitioned.select(
        "id", "position", explode(octants).alias("parent"), lit(False).alias("counted")
    )
    frontier = frontier.withColumn("found", lit(0))
    for level in range(depth + 1):
        frontier = _expand_frontier(
            frontier, cells.filter(col("level") == level), arc_to_chord_km(radius_km)
        )

    leaves = sites.select(
        _cell_of(lit(CELL_KM[depth])).alias("parent"),
        col("position").alias("site"),
        "weight",
    )
    chord = length(*(col(f"position.{axis}") - col(f"site.{axis}") for axis in AXES))
    candidates = frontier.join(leaves, "parent", "left").withColumn("chord", chord)
    leaf_weight = when(
        ~col("counted") & (col("chord") <= arc_to_chord_km(radius_km)), col("weight")
    )
    return candidates.groupBy("id").agg(
        (F.sum("found") + sum_or_zero(leaf_weight)).alias("nearby"),
        chord_to_arc_km(F.min("chord")).alias("nearest_km"),
    )


def _build_cell_index(sites: DataFrame) -> DataFrame:
    """Index the non-empty cells at every level. Octants are the traversal roots and are their own parents."""
    sites_by_level = sites.select(
        "*", posexplode(lit(list(CELL_KM))).alias("level", "km")
    )
    parent = _cell_of(least(col("km") * (CELL_KM[0] / CELL_KM[1]), lit(CELL_KM[0])))
    bbox = {
        f"{agg_fn.__name__}_{axis}": agg_fn(f"position.{axis}")
        for axis in AXES
        for agg_fn in (F.min, F.max)
    }
    return sites_by_level.groupBy(
        "level", parent.alias("parent"), _cell_of(col("km")).alias("cell")
    ).agg(
        count("*").alias("sites"), F.sum("weight").alias("weight"), *alias_columns(bbox)
    )


def _expand_frontier(
    frontier: DataFrame, cells: DataFrame, radius_chord_km: float
) -> DataFrame:
    """Replace each point's frontier cells with their children, pruning those that cannot affect the result.

    Weight that has already been counted is carried forward in `found`, on rows with a null parent.
    """
    below_min = [col(f"min_{axis}") - col(f"position.{axis}") for axis in AXES]
    above_max = [col(f"position.{axis}") - col(f"max_{axis}") for axis in AXES]
    distance_bounds = {
        "near": length(
            *(greatest(low, high, lit(0.0)) for low, high in zip(below_min, above_max))
        ),
        "far": length(*(least(low, high) for low, high in zip(below_min, above_max))),
    }
    children = frontier.join(cells, "parent", "left").withColumns(distance_bounds)
    children = children.withColumn(
        "best", F.min("far").over(Window.partitionBy("id")) + TOLERANCE_KM
    )
    within_radius = col("far") <= radius_chord_km - TOLERANCE_KM
    crosses_boundary = ~within_radius & (col("near") <= radius_chord_km + TOLERANCE_KM)
    counted_weight = col("found") + when(
        within_radius & ~col("counted"), col("weight")
    ).otherwise(0)
    should_expand = crosses_boundary | (col("near") <= col("best"))
    next_entries = array(
        struct(when(should_expand, col("cell")).alias("parent"), lit(0).alias("found")),
        struct(lit(None).alias("parent"), counted_weight.alias("found")),
    )
    next_frontier = children.select(
        "id", "position", within_radius.alias("counted"), inline(next_entries)
    )
    return next_frontier.filter("parent IS NOT NULL OR found > 0")


def _cell_of(edge_km: Column) -> Column:
    return _cell_id(*(floor(col(f"position.{axis}") / edge_km) for axis in AXES))


def _cell_id(*indices: Column) -> Column:
    return struct(
        *(index.cast("bigint").alias(axis) for index, axis in zip(indices, AXES))
    )
