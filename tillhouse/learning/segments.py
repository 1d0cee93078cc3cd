"""Customer segmentation: k-means on log-transformed, standardised recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.plans.silver import open_silver
from tillhouse.reports.customers import compute_rfm_measures
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each customer's RFM metrics and segment, numbered 0 to 4 in ascending order of spend.

    Campaigns can target segments instead of individual scores. Use `predict_segments` to assign new customers with
    the saved model.
    """
    customers = compute_rfm_measures(open_silver(spark, data_dir))
    model_table = Lake(spark, lake_dir).models.table("customer_segments")
    train_segments(customers, model_table)
    return predict_segments(customers, model_table)


def train_segments(
    customers: DataFrame,
    model_table: Table,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 1,
) -> None:
    """Fit k-means, saving segment profiles as table rows and the scaling parameters and centroids as metadata."""
    stat_exprs = (
        array(avg(feature), stddev_pop(feature)) for feature in _log_features()
    )
    customer_count, *feature_stats = customers.agg(count("*"), *stat_exprs).first()
    scaling = [(mean or 0.0, stddev or 1.0) for mean, stddev in feature_stats]
    centroids = [[0.0] * len(RFM_COLUMNS)]
    if customer_count:
        features_df = customers.select(
            array_to_vector(array(*_standardised_features(scaling))).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(features_df)
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()),
            key=lambda centroid: centroid[::-1],
        )
    profiles = customers.groupBy(
        _nearest_centroid(scaling, centroids).alias("segment")
    ).agg(
        count("*").alias("customers"),
        *(avg(name).alias(f"avg_{name}") for name in RFM_COLUMNS),
    )
    model_table.replace(profiles, marks={"scaling": scaling, "centres": centroids})


def predict_segments(customers: DataFrame, model_table: Table) -> DataFrame:
    """Assign each new or existing customer to the segment with the nearest saved centroid."""
    model_params = model_table.snapshot().marks
    return customers.withColumn(
        "segment", _nearest_centroid(model_params["scaling"], model_params["centres"])
    )


def _log_features() -> list[Column]:
    return [log1p(greatest(col(name), lit(0))) for name in RFM_COLUMNS]


def _standardised_features(scaling: Sequence[Sequence[float]]) -> list[Column]:
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(_log_features(), scaling)
    ]


def _nearest_centroid(
    scaling: Sequence[Sequence[float]], centroids: Sequence[Sequence[float]]
) -> Column:
    features = _standardised_features(scaling)
    squared_distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
