"""Customer reports: RFM scores, cohort retention and distinct buyer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillhouse.functions.dates import to_month_index, truncate_to_month
from tillhouse.functions.money import cents_to_currency, sum_or_zero
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.ordered import percentile_rank, values_at_ranks
from tillhouse.plans.sales import dated_orders, order_totals, sales_lines, with_category
from tillhouse.plans.silver import open_silver
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake, TableSource

# Maps each score column to its measure expression, signed so that higher is better.
RFM_MEASURES = {
    "r_score": "double(-recency_days)",
    "f_score": "double(frequency)",
    "m_score": "monetary",
}
QUINTILES = (20, 40, 60, 80)


def compute_rfm_measures(silver: TableSource) -> DataFrame:
    """Compute recency (days before the latest purchase overall), order count and spend with freight per customer."""
    orders = (
        order_totals(silver)
        .join(dated_orders(silver), "order_id")
        .filter("customer_id IS NOT NULL")
    )
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.max("purchase_date").alias("last_purchase"),
            count("*").alias("frequency"),
            cents_to_currency(sum_or_zero("amount_cents")).alias("monetary"),
        )
    )
    recency = datediff(
        lit(customers.agg(F.max("last_purchase")).first()[0]), "last_purchase"
    )
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 by recency, frequency and monetary quintile. Ties get the same score.

    A score is one plus the number of exact quintile boundaries that the value exceeds, so scoring needs only
    twelve boundary values and avoids a global sort of the customers.
    """
    customers = compute_rfm_measures(open_silver(spark, data_dir))
    measures = customers.select(
        *(expr(measure).alias(score) for score, measure in RFM_MEASURES.items())
    )
    ranks = {f"p{percent}": percentile_rank(percent) for percent in QUINTILES}
    quintiles = values_at_ranks(
        measures.unpivot([], None, "score", "value"), ["score"], "value", ranks
    )
    boundaries = {score: values for score, *values in quintiles.collect()}
    scores = {
        score: sum(
            (
                (expr(measure) > boundary).cast("int")
                for boundary in boundaries.get(score, ())
            ),
            lit(1),
        )
        for score, measure in RFM_MEASURES.items()
    }
    return customers.withColumns(scores)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Includes orders of any status, with or without items. Months in which a cohort has no orders are omitted.
    """
    orders = dated_orders(open_silver(spark, data_dir)).filter(
        "customer_id IS NOT NULL"
    )
    activity = orders.groupBy(
        "customer_id", truncate_to_month("purchase_date").alias("month")
    ).count()
    cohorts = (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (to_month_index("month") - to_month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.sum("count").alias("order_count"), count("*").alias("active_customers"))
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    with_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count units and estimate distinct buyers per category and month, per category, per month and overall.

    Writes one HLL sketch per category and month to gold.buyer_sketches. The rollup levels merge those sketches
    instead of rescanning the sales.
    """
    silver = open_silver(spark, data_dir)
    lines = with_category(
        sales_lines(silver, dated_orders(silver).filter("customer_id IS NOT NULL")),
        silver,
    )
    sketches = lines.groupBy(
        "category", truncate_to_month("purchase_date").alias("purchase_month")
    ).agg(count("*").alias("units"), distinct_sketch("customer_id").alias("sketch"))
    stored_sketches = Lake(spark, lake_dir).gold.table("buyer_sketches").store(sketches)
    level = lit(["category_month", "category", "month", "all"])[
        grouping_id().cast("int")
    ]
    estimates = stored_sketches.cube("category", "purchase_month").agg(
        level.alias("level"),
        F.sum("units").alias("units"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    return estimates.select("level", "category", "purchase_month", "units", "buyers")
