"""Data quality checks for the coordinates used in distance calculations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.geo import distance_km, position
from tillhouse.operators.ordered import percentile_rank, values_at_ranks
from tillhouse.plans.sales import places
from tillhouse.plans.silver import open_silver

MAX_SHIFT_KM = 25


def quality_misplaced_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip prefixes whose Silver coordinates are more than 25 km from the median of their raw points.

    Silver uses the mean, which a single zero, swapped or sign-flipped coordinate can heavily distort. The median
    (the lower middle value, per axis) is robust to such outliers and can replace it. shift_km is null if the
    Silver coordinates are missing or out of range.
    """
    silver = open_silver(spark, data_dir)
    coordinates = silver.bronze.read("geolocation").selectExpr(
        "geolocation_zip_code_prefix AS zip_code_prefix",
        "stack(2, 'lat', geolocation_lat, 'lng', geolocation_lng) AS (axis, degrees)",
    )
    axis_medians = values_at_ranks(
        coordinates.dropna(),
        ["zip_code_prefix", "axis"],
        "degrees",
        {"median": percentile_rank(50)},
    )

    def pivot_median(axis: str) -> Column:
        return F.max(when(col("axis") == axis, col("median"))).alias(f"median_{axis}")

    medians = axis_medians.groupBy("zip_code_prefix").agg(
        pivot_median("lat"), pivot_median("lng")
    )
    median_points = medians.withColumn(
        "centre", position(col("median_lat"), col("median_lng"))
    ).dropna(subset="centre")
    distances = median_points.join(places(silver), "zip_code_prefix", "left").select(
        *medians.columns, distance_km(col("centre"), col("position")).alias("shift_km")
    )
    return distances.filter(coalesce(col("shift_km") > MAX_SHIFT_KM, lit(True)))
