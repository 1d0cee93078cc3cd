"""Row counts and profiles computed from a lake's stored data, for reconciliation against source-reported totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    to_date,
)

from tillhouse.deliveries import FIRST_BATCH, MALFORMED_RECORD
from tillhouse.functions.money import to_cents, cents_to_currency, sum_or_zero
from tillhouse.functions.parsing import read_amount
from tillhouse.marketplace import REVIEW_COMMENTS
from tillhouse.operators.columns import (
    column_named,
    count_rows,
    with_labels,
    alias_columns,
    union_by_name,
)
from tillhouse.settings import TableSpec, fact_names
from tillhouse.sources.lake import Lake

PII_COLUMNS = ("customer_id", *REVIEW_COMMENTS)


def table_sizes(lake: Lake) -> DataFrame:
    """Return the row count of every Bronze, Silver and Gold table."""
    counts = [
        count_rows(df, "row_count", **labels) for df, labels in _stored_tables(lake)
    ]
    if not counts:
        return lake.spark.createDataFrame(
            [], "layer string, table_name string, row_count bigint"
        )
    return union_by_name(counts)


def personal_values(lake: Lake) -> DataFrame:
    """Count the rows and non-empty `PII_COLUMNS` values in every Bronze, Silver and Gold table."""

    def count_pii_values(df: DataFrame) -> DataFrame:
        pii_count = sum(
            (count_if(length(name) > 0) for name in PII_COLUMNS if name in df.columns),
            lit(0),
        )
        return df.agg(
            count("*").alias("row_count"),
            pii_count.cast("bigint").alias("personal_values"),
        )

    return union_by_name(
        with_labels(count_pii_values(df), **labels)
        for df, labels in _stored_tables(lake)
    )


def source_summary(lake: Lake) -> DataFrame:
    """Return each Bronze table's source file, latest batch, row count and null count across business columns."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        metrics = {
            "source_file": coalesce(F.max("source_file"), lit(spec.source_file)),
            "batch_id": coalesce(F.max("batch_id"), lit(FIRST_BATCH)),
            "row_count": count("*"),
            "null_cells": sum(
                count_if(column_named(name).isNull()) for name in spec.columns
            )
            + lit(0),
        }
        return with_labels(
            lake.bronze.read(spec.name).agg(*alias_columns(metrics)),
            table_name=spec.name,
        )

    return union_by_name(map(summarize_table, lake.specs.values()))


def profile_columns(lake: Lake) -> DataFrame:
    """Profile each source column in Bronze: data type, non-null count, distinct count and maximum.

    Useful for checking the inferred schema of a new source.
    """

    def profile_table(name: str) -> DataFrame:
        df = lake.bronze.read(name).drop(
            "ingestion_timestamp", "source_file", "batch_id", MALFORMED_RECORD
        )
        stats = [struct(*alias_columns(_column_stats(*column))) for column in df.dtypes]
        return with_labels(
            df.agg(array(*stats).alias("entries")).select(inline("entries")),
            table_name=name,
        )

    return union_by_name(map(profile_table, lake.specs))


def row_counts_per_batch(lake: Lake) -> DataFrame:
    """Return row counts by Bronze table and batch."""
    df = union_by_name(
        with_labels(lake.bronze.read(name).select("batch_id"), table_name=name)
        for name in lake.specs
    )
    return df.groupBy("table_name", "batch_id").agg(count("*").alias("row_count"))


def daily_arrivals(lake: Lake) -> DataFrame:
    """Return the row count, distinct line count and last line number by Bronze fact table and arrival date."""
    arrivals = union_by_name(
        with_labels(
            lake.bronze.read(name).select(_arrival_date(), "line_no"), table_name=name
        )
        for name in fact_names(lake.specs)
    )
    return arrivals.groupBy("table_name", "arrival_date").agg(
        *_line_counts(), F.max("line_no").alias("last_line_no")
    )


def item_checksums(lake: Lake) -> DataFrame:
    """Return Bronze item counts and price totals by batch and arrival date. Maintenance must not change them."""
    items = lake.bronze.read("order_items").withColumn(
        "price", read_amount(col("price"))
    )
    price_total = cents_to_currency(sum_or_zero(to_cents("price"))).alias("price_total")
    return items.groupBy("batch_id", _arrival_date()).agg(*_line_counts(), price_total)


def _column_stats(name: str, data_type: str) -> dict[str, Column]:
    column, null = column_named(name), lit(None)
    return {
        "column_name": lit(name),
        "stored_type": lit(data_type),
        "filled_values": count(column),
        "distinct_values": count_distinct(column),
        "max_number": (
            F.max(column) if data_type in ("int", "bigint", "double") else null
        ).cast("double"),
        "max_time": (F.max(column) if data_type == "timestamp" else null).cast(
            "timestamp"
        ),
    }


def _arrival_date() -> Column:
    return to_date("arrived_at").alias("arrival_date")


def _line_counts() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_distinct("line_no").alias("distinct_lines"),
    ]


def _stored_tables(lake: Lake) -> list[tuple[DataFrame, dict[str, str]]]:
    layers = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}
    return [
        (layer.read(name), {"layer": layer_name, "table_name": name})
        for layer_name, layer in layers.items()
        for name in layer.names()
    ]
