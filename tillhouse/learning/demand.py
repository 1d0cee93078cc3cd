"""Forecast daily unit sales per category.

Category-level sales are too noisy to fit individual trends, so the forecast is top-down: fit a trend to weekly
totals, then disaggregate it by day-of-week seasonality and each category's recent share of sales.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    floor,
    inline,
    lit,
    struct,
)

from tillhouse.plans.sales import dated_orders, sales_lines, with_category
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize

FORECAST_START = date(2023, 10, 1)
FORECAST_DAYS = 28

# Exponential decay over the full history: each week's weight is this fraction of the following week's.
WEEKLY_DECAY = 0.95


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Return daily forecast and actual units per category for the four weeks from `start_date`.

    The forecast uses only purchases before `start_date`, so the result serves as a backtest for inventory planning.
    """
    silver = open_silver(spark, data_dir)
    lines = with_category(sales_lines(silver, dated_orders(silver)), silver)
    daily_sales = materialize(
        lines.groupBy("category", "purchase_date").agg(count("*").alias("units"))
    )
    actuals = daily_sales.toDF("category", "forecast_date", "actual_units")
    backtest = forecast_units(daily_sales, start_date, FORECAST_DAYS).join(
        actuals, ["category", "forecast_date"], "left"
    )
    return backtest.fillna({"actual_units": 0}).select(
        *actuals.columns, "forecast_units"
    )


def forecast_units(
    daily_sales: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Forecast from `start_date` for each category with history in `daily_sales` (category, purchase_date, units)."""
    history = daily_sales.withColumn(
        "age", datediff(lit(start_date), "purchase_date") - 1
    ).filter("age >= 0")
    units_by_age = dict(history.groupBy("age").agg(F.sum("units")).collect())
    units_by_week = np.zeros((max(units_by_age, default=0) // 7 + 1, 7))
    units_by_week.flat[list(units_by_age)] = list(units_by_age.values())
    weights = WEEKLY_DECAY ** np.arange(len(units_by_week))

    weighted_units = col("units") * F.pow(WEEKLY_DECAY, floor(col("age") / 7))
    share = F.sum(weighted_units) / float(weights @ units_by_week.sum(axis=1) or 1)
    daily_forecasts = [
        struct(
            lit(start_date + timedelta(day)).alias("forecast_date"),
            lit(total).alias("total"),
        )
        for day, total in enumerate(
            _forecast_daily_totals(units_by_week, weights, horizon_days)
        )
    ]
    category_shares = (
        history.groupBy("category")
        .agg(share.alias("share"))
        .select("*", inline(array(*daily_forecasts)))
    )
    return category_shares.selectExpr(
        "category", "forecast_date", "share * total AS forecast_units"
    )


def _forecast_daily_totals(
    units_by_week: np.ndarray, weights: np.ndarray, horizon_days: int
) -> list[float]:
    """Forecast total daily units across all categories.

    `units_by_week` has seven days per row, in reverse chronological order. Weeks with no sales are treated as missing.
    """
    weekly_totals = units_by_week.sum(axis=1)
    observed_weeks = np.flatnonzero(weekly_totals * weights)
    if not len(observed_weeks):
        return [0.0] * horizon_days
    # Fit a linear trend only if the observed history is longer than the forecast horizon.
    degree = 1 if 7 * len(observed_weeks) > horizon_days else 0
    trend = np.polyfit(
        -1.0 - observed_weeks,
        weekly_totals[observed_weeks],
        degree,
        w=np.sqrt(weights[observed_weeks]),
    )
    weekday_shares = (weights @ units_by_week)[::-1] / (weights @ weekly_totals)
    return [
        float(max(np.polyval(trend, day // 7), 0) * weekday_shares[day % 7])
        for day in range(horizon_days)
    ]
