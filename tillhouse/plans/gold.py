"""Gold layer: the order line fact table and its aggregates by order, customer, seller and product.

Exact values are rounded half away from zero, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    rint,
    signum,
    when,
    zeroifnull,
)

from tillhouse.functions.money import (
    INTEGER_DECIMAL_TYPE,
    to_cents,
    cents_to_currency,
    rounded_ratio,
    to_scaled_integer,
)
from tillhouse.operators.columns import alias_columns, union_by_name
from tillhouse.operators.ids import pack_ids, unpack_ids
from tillhouse.operators.key_filter import BloomFilter
from tillhouse.operators.summaries import Summary
from tillhouse.plans.runs import BUILT_FROM, Outcome, RunReport, run_stage
from tillhouse.plans.sales import order_facts, payments_per_order, scored_lines
from tillhouse.plans.silver import is_synced_with_bronze
from tillhouse.sources.lake import (
    VersionPinnedSource,
    TransformedSource,
    Lake,
    TableSource,
)

FACT_TABLE = "fact_order_items"
FACT_SOURCES = ("orders", "order_items", "order_payments", "order_reviews")

# Output columns of the fact table, in schema order.
FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "total_amount",
    "payment_value",
    "payment_type",
    "avg_installments",
    "order_status",
    "purchase_timestamp",
    "delivered_date",
    "order_estimated_delivery_date",
    "review_score",
    "delivery_days",
    "delay_flag",
    "on_time_flag",
)

# Fixed-point scale for an order's mean review score, which is a fraction such as 13/3. The scale is divisible by
# every review count up to 22, and by 200, so those scores can be summed exactly as integers.
SCORE_UNITS = 2_327_925_600


def fact_order_items(silver: TableSource) -> DataFrame:
    """Return one row per item with a matching order. Payment and score columns are order-level: do not sum them."""
    orders_with_payments = order_facts(silver).join(
        payments_per_order(silver), "order_id", "left"
    )
    return scored_lines(silver, orders_with_payments).select(*FACT_COLUMNS)


def order_summary(lines: DataFrame) -> DataFrame:
    """Return the item count, monetary totals, status and delivery time for each order."""
    totals = {
        "total_items": count("order_item_id"),
        "total_price": cents_to_currency(F.sum(to_cents("price"))),
        "total_freight": cents_to_currency(F.sum(to_cents("freight_value"))),
        "total_amount": cents_to_currency(F.sum(to_cents("total_amount"))),
    }
    # These columns are constant within an order. Using them as grouping keys keeps the aggregation hash-based.
    order_columns = ("order_status", "purchase_date", "delivered_date", "delivery_days")
    by_order = lines.withColumnRenamed("purchase_timestamp", "purchase_date").groupBy(
        "order_id", *order_columns
    )
    return by_order.agg(*alias_columns(totals)).select(
        "order_id", *totals, *order_columns
    )


def customer_metrics(lines: DataFrame) -> DataFrame:
    """Return order count, spend, last purchase and mean score per customer. avg_order_value is averaged over lines."""
    amount_cents = to_cents("total_amount")
    metrics = {
        "total_orders": count_distinct("order_id"),
        "total_spent": cents_to_currency(F.sum(amount_cents)),
        "avg_order_value": cents_to_currency(
            rounded_ratio(F.sum(amount_cents), count(amount_cents))
        ),
        "last_order_date": F.max("purchase_timestamp"),
        "avg_review_score": _mean_score(
            *_score_totals().values(), count("*"), digits=1
        ),
    }
    return lines.groupBy("customer_id").agg(*alias_columns(metrics))


def score_units() -> Column:
    """Return review_score as an integer scaled by `SCORE_UNITS`."""
    return to_scaled_integer(col("review_score"), SCORE_UNITS)


def _score_totals() -> dict[str, Column]:
    """Return aggregates for the sum of scaled scores and the number of scores that were rounded when scaled."""
    scaled_score = col("review_score") * SCORE_UNITS
    return {
        "_score_units": F.sum(score_units()),
        "_rounded_scores": count_if(
            F.abs(scaled_score - rint(scaled_score)) > F.abs(scaled_score) * 2.0**-50
        ),
    }


def _mean_score(
    scaled_sum: Column, rounded_count: Column, lines: Column, digits: int
) -> Column:
    """Return the rounded mean score, allowing half a unit of error per rounded score when detecting ties."""
    doubled_sum = (
        scaled_sum.cast("decimal(30,0)") * 2
        + signum(scaled_sum).cast("int") * rounded_count
    )
    return rounded_ratio(
        doubled_sum, lines.cast(INTEGER_DECIMAL_TYPE) * (2 * SCORE_UNITS), digits
    )


def _stored_mean_score() -> Column:
    return _mean_score(
        col("_score_units"), col("_rounded_scores"), col("_rows"), digits=2
    )


def _sales_totals() -> dict[str, Column]:
    price_cents = to_cents("price")
    return {
        "_price_cents": F.sum(price_cents),
        "_priced": count(price_cents),
    } | _score_totals()


def _revenue() -> Column:
    return when(col("_priced") > 0, cents_to_currency("_price_cents"))


def _seller_totals() -> dict[str, Column]:
    # The distinct order count is additive because all lines of an order are always added or retracted together.
    return _sales_totals() | {
        "_orders": count_distinct("order_id"),
        "_on_time": F.sum("on_time_flag"),
        "_days": F.sum("delivery_days"),
        "_delivered": count("delivery_days"),
    }


def _seller_performance_from_stored_fact(lines: DataFrame) -> DataFrame:
    """Compute seller performance, counting distinct orders as lines minus duplicate (seller, order) pairs.

    A Bloom filter selects the candidate duplicates. Only those are shuffled with their IDs and counted exactly.
    """
    pairs = lines.select("seller_id", "order_id").filter("order_id IS NOT NULL")
    candidates = BloomFilter.of_groups(pairs, pairs.columns, count("*") > 1).passing(
        pairs
    )
    duplicate_counts = (
        candidates.groupBy(*pairs.columns)
        .agg((count("*") - 1).alias("_repeats"))
        .drop("order_id")
    )

    def build_totals() -> dict[str, Column]:
        order_count = count("order_id") - zeroifnull(F.sum("_repeats"))
        return _seller_totals() | {
            "_rows": count_if(isnull("_repeats")),
            "_orders": order_count,
        }

    return replace(SELLER_PERFORMANCE, totals=build_totals).of(
        union_by_name([lines, duplicate_counts])
    )


def _seller_measures() -> dict[str, Column]:
    # Revenue excludes freight, and undelivered lines count against the on-time rate.
    return {
        "total_orders": col("_orders"),
        "total_revenue": _revenue(),
        "avg_review_score": _stored_mean_score(),
        "on_time_delivery_rate": rounded_ratio(
            col("_on_time") * 100, col("_rows"), digits=1
        ),
        "avg_delivery_days": rounded_ratio(col("_days"), col("_delivered"), digits=1),
    }


def _product_measures() -> dict[str, Column]:
    return {
        "total_quantity": col("_rows"),
        "total_sales": _revenue(),
        "avg_price": cents_to_currency(
            rounded_ratio(col("_price_cents"), col("_priced"))
        ),
        "avg_review_score": _stored_mean_score(),
    }


SELLER_PERFORMANCE = Summary(
    "seller_performance", ("seller_id",), _seller_totals, _seller_measures
)
PRODUCT_PERFORMANCE = Summary(
    "product_performance", ("product_id",), _sales_totals, _product_measures
)

SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "order_summary": order_summary,
    "customer_metrics": customer_metrics,
    SELLER_PERFORMANCE.name: SELLER_PERFORMANCE.of,
    PRODUCT_PERFORMANCE.name: PRODUCT_PERFORMANCE.of,
}

# Summary builders for lines read from storage, which are no longer partitioned by order.
_STORED_FACT_SUMMARIES = SUMMARIES | {
    SELLER_PERFORMANCE.name: _seller_performance_from_stored_fact
}


@dataclass(frozen=True)
class ReusableGold:
    """Gold data that a rebuild can reuse: fact `lines` outside `changed_orders`, and any complete `summaries`."""

    lines: DataFrame
    changed_orders: BloomFilter
    summaries: Mapping[str, DataFrame] = field(default_factory=dict)


def rebuild_gold(lake: Lake, reusable: ReusableGold | None = None) -> RunReport:
    """Rebuild the fact table from the stored Silver facts, then the four summaries from the stored fact table.

    Rows that the caller marks as `reusable` are copied instead of recomputed.
    """
    report = run_stage(
        lake.spark, "gold", [FACT_TABLE], lambda _: rebuild_fact(lake, reusable)
    )
    if report.succeeded:
        report += run_stage(
            lake.spark,
            "gold",
            SUMMARIES,
            lambda name: rebuild_summary(lake, name, reusable),
        )
    return report


def rebuild_fact(lake: Lake, reusable: ReusableGold | None = None) -> Outcome:
    """Overwrite the fact table and record the Silver versions it was built from."""
    versions = lake.silver.versions(FACT_SOURCES)
    silver = VersionPinnedSource(lake.silver, versions)
    reused_dfs = []
    if reusable:
        silver = TransformedSource(silver, reusable.changed_orders.passing)
        reused_dfs = [reusable.changed_orders.rejected(reusable.lines)]
    fact_df = union_by_name(
        [unpack_ids(fact_order_items(TransformedSource(silver, pack_ids))), *reused_dfs]
    )
    return Outcome(
        rows=lake.gold.table(FACT_TABLE).replace(fact_df, marks={BUILT_FROM: versions})
    )


def rebuild_summary(
    lake: Lake, name: str, reusable: ReusableGold | None = None, *, resume: bool = False
) -> Outcome:
    """Rebuild one of the `SUMMARIES` from the stored fact table.

    With `resume`, commit an interrupted run's staged write instead, if it was built from the same fact table version.
    """
    fact_table = lake.gold.table(FACT_TABLE)
    table = lake.gold.table(name)
    recipe = f"{FACT_TABLE} {fact_table.snapshot().number}"
    if resume and table.resume(recipe):
        return Outcome(rows=table.snapshot().rows)
    if reusable and name in reusable.summaries:
        summary_df = reusable.summaries[name]
    else:
        summary_df = unpack_ids(
            _STORED_FACT_SUMMARIES[name](pack_ids(fact_table.read()))
        )
    return Outcome(
        rows=table.replace(
            summary_df, marks={BUILT_FROM: fact_table.mark(BUILT_FROM)}, recipe=recipe
        )
    )


def is_up_to_date(lake: Lake, name: str) -> bool:
    """Return whether a stored Gold table is known to match a full rebuild of Silver and Gold from Bronze."""
    is_synced_with_silver = lake.gold.table(name).mark(
        BUILT_FROM
    ) == lake.silver.versions(FACT_SOURCES)
    return is_synced_with_silver and all(
        is_synced_with_bronze(lake, source) for source in FACT_SOURCES
    )
