"""Seller settlement: billed amounts and pro rata allocation of customer payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    desc,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import (
    INTEGER_DECIMAL_TYPE,
    to_cents,
    cents_to_currency,
    sum_or_zero,
)
from tillhouse.marketplace import PAYMENT_KEY
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordered import running_totals
from tillhouse.operators.versions import latest
from tillhouse.plans.sales import sales_lines
from tillhouse.plans.silver import open_silver
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.lake import Lake


def seller_monthly_settlement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute billed and received amounts per seller and purchase month, and write them to gold.seller_statements.

    Per-order allocations are written to gold.order_shares. Payments are deduplicated, and those that match no order
    with lines are written to quarantine.unassigned_payments.
    """
    lake = Lake(spark, lake_dir)
    silver = open_silver(spark, data_dir)
    grouped_lines = sales_lines(silver).groupBy(
        "order_id",
        "seller_id",
        truncate_to_month("purchase_timestamp").alias("purchase_month"),
    )
    bills = grouped_lines.agg(
        (sum_or_zero(to_cents("price")) + sum_or_zero(to_cents("freight_value")))
        .cast(INTEGER_DECIMAL_TYPE)
        .alias("billed")
    )
    bills, payments = run_in_parallel(
        spark, materialize, [bills, latest(silver.read("order_payments"), PAYMENT_KEY)]
    )

    unmatched_payments = skew_aware_join(
        payments, bills.select("order_id").distinct(), "order_id", "left_anti"
    )
    lake.quarantine.table("unassigned_payments").replace(unmatched_payments)
    shares = allocate_payments(
        bills,
        payments.groupBy("order_id").agg(
            F.sum(to_cents("payment_value")).alias("paid")
        ),
    )
    amounts = {name: cents_to_currency(name) for name in ("billed", "received")}
    stored_shares = lake.gold.table("order_shares").store(shares.withColumns(amounts))

    billed = F.sum(to_cents("billed"))
    received = F.sum(to_cents("received"))
    statements = stored_shares.groupBy("seller_id", "purchase_month").agg(
        count("*").alias("order_count"),
        cents_to_currency(billed).alias("billed"),
        cents_to_currency(received).alias("received"),
        cents_to_currency(received - billed).alias("balance"),
    )
    return lake.gold.table("seller_statements").store(statements)


def allocate_payments(bills: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Allocate each order's `paid` cents across its bills (order_id, seller_id, billed) as a `received` column.

    Shares are proportional to the positive billed amounts, or equal if none is positive. They are rounded to whole
    cents by the largest remainder method, with ties broken by seller_id, so they sum exactly to the amount paid.
    """
    positive_billed = greatest("billed", lit(0))
    totals = bills.groupBy("order_id").agg(
        F.sum(positive_billed).alias("all_billed"), count("*").alias("sellers")
    )
    is_pro_rata = col("all_billed") > 0
    abs_paid = F.abs(zeroifnull("paid")).cast("bigint")
    weight = when(is_pro_rata, positive_billed).otherwise(1)
    total_weight = when(is_pro_rata, col("all_billed")).otherwise(col("sellers"))
    base_shares = skew_aware_join(
        bills, totals.join(payment_totals, "order_id", "left"), "order_id", "inner"
    ).withColumns(
        {
            "share": call_function("div", abs_paid * weight, total_weight),
            "remainder": abs_paid * weight % total_weight,
        }
    )
    order_by = [desc("remainder"), asc_nulls_last("seller_id")]
    ranked = running_totals(
        base_shares, ["order_id"], order_by, {"place": lit(1), "dealt": col("share")}
    )
    received = col("share") + (col("place") <= abs_paid - col("dealt_total")).cast(
        "int"
    )
    return ranked.select(
        *bills.columns,
        when(col("paid") < 0, -received).otherwise(received).alias("received"),
    )
