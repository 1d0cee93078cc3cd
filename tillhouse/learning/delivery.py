"""Predict an order's delivery duration and late delivery risk at purchase time.

Both are generalised linear models over the same features: seller-to-customer distances, the promised lead time,
and historical delivery times for the sellers and the customer's state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    sinh,
    zeroifnull,
)

from tillhouse.functions.geo import distance_km
from tillhouse.learning import TRAINING_END
from tillhouse.learning.linear import fit_linear, linear_score, logistic
from tillhouse.operators.columns import alias_columns, union_by_name
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans import sales
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake, TableSource
from tillhouse.sources.tables import Table

# Distances and durations are asinh-transformed so that outliers (bad coordinates, mistyped years) do not dominate
# the fit. The transform is roughly linear up to these scales and logarithmic beyond, including for negative values.
USUAL_KM, USUAL_DAYS = 1000, 10

# Target encoding smoothing: a group with this many shipments is shrunk halfway towards the global mean.
PRIOR_SHIPMENTS = 5

FEATURES = (
    "promised_days",
    "sellers",
    "unplaced",
    "farthest",
    "mean_distance",
    "slowest_seller",
    "mean_seller",
    "state",
)


@dataclass(frozen=True)
class PredictionTarget:
    """A prediction target: its order-level label column, GLM family, and mapping from linear score to prediction."""

    label: str
    family: str
    from_score: Callable[[Column], Column]


LATENESS = PredictionTarget("was_late", "binomial", logistic)

# Fit on a log-like (asinh) scale so that the model reflects typical deliveries rather than a few very slow ones.
DURATION = PredictionTarget(
    "pace", "gaussian", lambda score: greatest(sinh(score) * USUAL_DAYS, lit(0.0))
)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the predicted late delivery risk and actual outcome for each order since the training cutoff.

    Support can warn customers, or sellers can expedite, before the promised date. was_late is null until delivery.
    """
    predictions = _train_and_predict(
        spark,
        data_dir,
        Lake(spark, lake_dir).models.table("late_delivery_risk"),
        LATENESS,
    )
    return predictions.filter("promised IS NOT NULL").selectExpr(
        "order_id", "was_late", "prediction AS risk"
    )


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the predicted and actual days to delivery for each order since the training cutoff.

    The predictions can improve delivery estimates at checkout. actual_days is null until delivery.
    """
    predictions = _train_and_predict(
        spark, data_dir, Lake(spark, lake_dir).models.table("delivery_days"), DURATION
    )
    return predictions.selectExpr(
        "order_id", "delivery_days AS actual_days", "prediction AS predicted_days"
    )


def build_shipments(silver: TableSource) -> DataFrame:
    """Return one row per dated order and seller with the distance in `km`, plus one null-seller row per order.

    The null-seller rows preserve orders without items, avoiding an outer join that a very large order would skew.
    """
    orders_with_location = skew_aware_join(
        sales.dated_orders(silver),
        sales.get_party_locations(silver, "customer"),
        "customer_id",
    )
    time_columns = (
        "purchase_timestamp",
        "order_estimated_delivery_date AS promised",
        "delivered_date",
        "delivery_days",
    )
    orders = materialize(
        orders_with_location.selectExpr(
            "order_id", "customer_state", "customer_position", *time_columns
        )
    )
    seller_shipments = sales.shipments(silver, orders).filter("seller_id IS NOT NULL")
    distance = distance_km(col("seller_position"), col("customer_position"))
    routes = skew_aware_join(
        seller_shipments, sales.get_party_locations(silver, "seller"), "seller_id"
    )
    shipments = union_by_name(
        [routes.select(*orders.columns, "seller_id", distance.alias("km")), orders]
    ).drop("customer_position")
    return shipments.withColumn("pace", asinh(col("delivery_days") / USUAL_DAYS))


def train_delivery_model(
    delivered_shipments: DataFrame, target: PredictionTarget, model_table: Table
) -> None:
    """Train on delivered shipments, saving target encoding statistics as table rows and the weights as metadata."""
    seller_shipments = delivered_shipments.filter("seller_id IS NOT NULL")
    global_mean = seller_shipments.agg(avg("pace")).first()[0] or 0.0
    encoding_stats = materialize(
        seller_shipments.selectExpr(
            "stack(2, 'seller_id', seller_id, 'customer_state', customer_state) AS (kind, id)",
            "pace",
        )
        .groupBy("kind", "id")
        .agg(
            F.sum(col("pace") - global_mean).alias("excess"),
            count("*").alias("shipments"),
        )
    )
    training_df = _build_order_features(
        delivered_shipments, encoding_stats, own_excess=col("pace") - global_mean
    )
    model_table.replace(
        encoding_stats,
        marks=fit_linear(training_df, target.label, FEATURES, target.family),
    )


def predict_delivery(
    shipments: DataFrame, target: PredictionTarget, model_table: Table
) -> DataFrame:
    """Return one row per order with the saved model's `prediction`, using only features known at purchase time."""
    snapshot = model_table.snapshot()
    features_df = _build_order_features(shipments, model_table.read(snapshot.number))
    return features_df.withColumn(
        "prediction", target.from_score(linear_score(snapshot.marks))
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, model_table: Table, target: PredictionTarget
) -> DataFrame:
    shipments = materialize(build_shipments(open_silver(spark, data_dir)))
    is_before_cutoff = col("purchase_timestamp") < TRAINING_END
    train_delivery_model(
        shipments.filter(is_before_cutoff & (col("delivered_date") < TRAINING_END)),
        target,
        model_table,
    )
    return predict_delivery(shipments.filter(~is_before_cutoff), target, model_table)


def _build_order_features(
    shipments: DataFrame, encoding_stats: DataFrame, own_excess: Column | None = None
) -> DataFrame:
    """Compute `FEATURES` per order. In training, pass `own_excess` for leave-one-out encoding to avoid leakage."""
    for key in ("seller_id", "customer_state"):
        residual_sum = col("excess")
        smoothed_count = col("shipments") + PRIOR_SHIPMENTS
        encoding = (
            residual_sum / smoothed_count
            if own_excess is None
            else (residual_sum - own_excess) / (smoothed_count - 1)
        )
        key_stats = encoding_stats.filter(col("kind") == key).select(
            col("id").alias(key), "excess", "shipments"
        )
        shipments = (
            skew_aware_join(shipments, key_stats, key)
            .withColumn(f"{key}_slowness", encoding)
            .drop("excess", "shipments")
        )
    features = {
        "promised_days": asinh(datediff("promised", "purchase_timestamp") / USUAL_DAYS),
        "sellers": log1p(count("seller_id")),
        "unplaced": (count("km") == 0).cast("int"),
        "farthest": asinh(F.max("km") / USUAL_KM),
        "mean_distance": asinh(avg("km") / USUAL_KM),
        "slowest_seller": F.max("seller_id_slowness"),
        "mean_seller": avg("seller_id_slowness"),
        "state": F.max("customer_state_slowness"),
    }
    by_order = shipments.groupBy(
        "order_id",
        "purchase_timestamp",
        "promised",
        "delivered_date",
        "delivery_days",
        "pace",
    )
    features_df = by_order.agg(
        *alias_columns(
            {name: zeroifnull(expr).cast("double") for name, expr in features.items()}
        )
    )
    return features_df.withColumn(
        "was_late", (col("delivered_date") > col("promised")).cast("int")
    )
