"""Running totals, exact quantiles and runs of equal values over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the rows into
slices of similar size, so a large group spans several. Windows run within each slice, and the contribution
of earlier slices is joined back from an offset table with at most one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillhouse.operators.columns import alias_columns
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import materialize

# Maps a group's value count to the 1-based rank of the value to select.
RankFunction = Callable[[Column], Column]


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """For each of `values`, add its inclusive running total as NAME and its group total as NAME_total.

    `order_by` must have no ties within a group.
    """
    sliced = _slices(df, [*group_by, *order_by])
    slice_keys = ["_slice", *group_by]

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = {"_slices": F.count("*").over(group_window)}
    for name in values:
        offset_exprs[f"_{name}_before"] = F.sum(name).over(preceding_window)
        offset_exprs[f"_{name}_overall"] = F.sum(name).over(group_window)
    slice_sums = sliced.groupBy(*slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = slice_sums.select(*slice_keys, *alias_columns(offset_exprs)).filter(
        "_slices > 1"
    )

    slice_window = Window.partitionBy(*slice_keys)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {}
    for name, value in values.items():
        totals[name] = F.sum(value).over(running_window) + zeroifnull(f"_{name}_before")
        totals[f"{name}_total"] = coalesce(
            f"_{name}_overall", F.sum(value).over(slice_window)
        )
    # Only the first and last groups of a slice can span slices, which bounds the broadcast size.
    return null_safe_join(sliced, broadcast(offsets), slice_keys, "left").select(
        *df.columns, *alias_columns(totals)
    )


def values_at_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Compute exact order statistics of the non-null values: one row per group, with a column for each of `ranks`."""
    histogram = df.dropna(subset=column).groupBy(*group_by, column).count()
    totals = running_totals(histogram, group_by, [column], {"seen": col("count")})
    conditions = {
        name: col("seen") >= rank_fn(col("seen_total"))
        for name, rank_fn in ranks.items()
    }
    return totals.groupBy(*group_by).agg(
        *(
            F.min(when(cond, col(column))).alias(name)
            for name, cond in conditions.items()
        )
    )


def percentile_rank(percent: int) -> RankFunction:
    """Return a rank function for the nearest-rank percentile, ceil(count * percent / 100)."""
    return lambda count: call_function("div", count * percent + 99, lit(100))


def number_runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    column: str,
    run_col: str,
) -> DataFrame:
    """Add `run_col`, numbering from 1 each group's runs of consecutive equal `column` values. Nulls compare equal."""
    slice_keys = ["_slice", *group_by]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    starts_run = (row_number().over(slice_window) == 1) | ~lag(column).over(
        slice_window
    ).eqNullSafe(col(column))
    flagged = _slices(df, [*group_by, *order_by]).withColumn("_starts", starts_run)
    numbered = flagged.withColumns(
        {
            "_run": count_if("_starts").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_opening": first(column).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_closes": lead("_starts").over(slice_window).isNull(),
        }
    )

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    continues_run = (row_number().over(group_window) > 1) & lag(column).over(
        group_window
    ).eqNullSafe(col("_opening"))
    slice_ends = numbered.filter("_closes").withColumn(
        "_new_runs", col("_run") - continues_run.cast("int")
    )
    offsets = slice_ends.select(
        *slice_keys,
        (F.sum("_new_runs").over(group_window) - col("_run")).alias("_offset"),
    )
    # Only the first group of a slice can have runs in earlier slices, which bounds the broadcast size.
    with_offsets = null_safe_join(
        numbered, broadcast(offsets.filter("_offset <> 0")), slice_keys, "left"
    )
    return with_offsets.select(
        *df.columns, (col("_run") + zeroifnull("_offset")).alias(run_col)
    )


def _slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give every consumer the same slices.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
