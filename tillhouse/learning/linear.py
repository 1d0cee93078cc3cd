"""Generalised linear models with plain Python weights, stored as table metadata and scored as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, lit

from tillhouse.session import materialize


def fit_linear(
    df: DataFrame, label_column: str, feature_columns: Sequence[str], family: str
) -> dict[str, Any]:
    """Fit a GLM to the labelled rows and return its `intercept` and its `weights` keyed by feature name."""
    labelled_df = df.select(
        col(label_column).cast("double").alias("label"),
        array(*feature_columns).alias("x"),
    ).dropna()
    # Two neutral pseudo-observations keep the fit well defined when the input is empty or has only one class.
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        "id", array_repeat(lit(0.0), len(feature_columns))
    )
    training_df = materialize(labelled_df.union(prior_df)).withColumn(
        "features", array_to_vector(col("x"))
    )
    model = GeneralizedLinearRegression(family=family, regParam=1e-6, tol=1e-3).fit(
        training_df
    )
    return {
        "intercept": model.intercept,
        "weights": dict(zip(feature_columns, map(float, model.coefficients))),
    }


def linear_score(model: Mapping[str, Any]) -> Column:
    """Return the linear predictor (intercept plus weighted features) for a model from `fit_linear`."""
    return sum(
        (col(name) * weight for name, weight in model["weights"].items()),
        lit(model["intercept"]),
    )


def logistic(score: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-score))
