"""Churn prediction: identify customers who will not order again within six months.

The model is a logistic regression on order recency and frequency. Training features are computed as of six months
before the end of the history, so the label is fully observed for every customer up to that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tillhouse.learning import TRAINING_END
from tillhouse.learning.linear import fit_linear, linear_score, logistic
from tillhouse.operators.columns import alias_columns
from tillhouse.plans.sales import dated_orders
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import Table

HORIZON_MONTHS = 6

# Half-lives in days. Each one defines an exponentially decayed order count feature.
HALF_LIVES = (45, 180)

FEATURES = ("recency", *(f"orders_{days}" for days in HALF_LIVES))


def customer_churn_risk(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each customer's six-month churn probability as of the training cutoff, with the actual outcome."""
    orders = (
        dated_orders(open_silver(spark, data_dir))
        .select("customer_id", "purchase_date")
        .dropna()
    )
    orders = materialize(orders)
    model_table = Lake(spark, lake_dir).models.table("customer_churn")
    cutoff_date = lit(TRAINING_END).cast("date")
    train_churn_model(orders, cutoff_date, model_table)
    return predict_churn(orders, cutoff_date, model_table).select(
        "customer_id", "history_orders", "churned", "risk"
    )


def train_churn_model(
    orders: DataFrame, cutoff_date: Column, model_table: Table
) -> None:
    """Train on orders (customer_id, purchase_date) before `cutoff_date` and save the weights as table metadata."""
    training_df = _build_customer_features(
        orders, add_months(cutoff_date, -HORIZON_MONTHS)
    )
    summary = training_df.agg(
        count("*").alias("customers"), avg("churned").alias("churn_rate")
    )
    model_table.replace(
        summary, marks=fit_linear(training_df, "churned", FEATURES, "binomial")
    )


def predict_churn(
    orders: DataFrame, as_of_date: Column, model_table: Table
) -> DataFrame:
    """Score `risk` with the saved model for customers with orders before `as_of_date`, using only those orders."""
    return _build_customer_features(orders, as_of_date).withColumn(
        "risk", logistic(linear_score(model_table.snapshot().marks))
    )


def _build_customer_features(orders: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute each customer's `FEATURES` at `as_of_date` and the `churned` label for the following horizon."""
    purchase_date = col("purchase_date")
    age_days = when(purchase_date < as_of_date, datediff(as_of_date, purchase_date))
    aggregations = {
        "history_orders": count(age_days),
        "churned": (
            count_if(
                (purchase_date >= as_of_date)
                & (purchase_date < add_months(as_of_date, HORIZON_MONTHS))
            )
            == 0
        ).cast("int"),
        "recency": log1p(F.min(age_days) / 30),
        **{
            f"orders_{half_life}": log1p(F.sum(F.pow(0.5, age_days / half_life)))
            for half_life in HALF_LIVES
        },
    }
    return (
        orders.groupBy("customer_id")
        .agg(*alias_columns(aggregations))
        .filter("history_orders > 0")
    )
