"""Data quality checks for key uniqueness and referential integrity."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.marketplace import TABLES
from tillhouse.operators.columns import (
    all_not_null,
    with_labels,
    alias_columns,
    union_by_name,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans.silver import open_bronze
from tillhouse.session import materialize
from tillhouse.settings import TableSpec
from tillhouse.sources.lake import TableSource


class ForeignKey(NamedTuple):
    child: str
    child_column: str
    parent: str
    parent_column: str


NAME_RELATIONS = {
    "item_order": ForeignKey("order_items", "order_id", "orders", "order_id"),
    "payment_order": ForeignKey("order_payments", "order_id", "orders", "order_id"),
    "review_order": ForeignKey("order_reviews", "order_id", "orders", "order_id"),
    "item_product": ForeignKey("order_items", "product_id", "products", "product_id"),
    "item_seller": ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    "order_customer": ForeignKey("orders", "customer_id", "customers", "customer_id"),
    "product_category": ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
}
ZIP_RELATIONS = {
    "customer_zip": ForeignKey(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    "seller_zip": ForeignKey(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
}
RELATIONS = NAME_RELATIONS | ZIP_RELATIONS

ZIP_DIGITS = 5


def quality_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and duplicates with conflicting values in each keyed Bronze table.

    Exact duplicates are harmless, but each conflict requires Silver to choose between versions.
    """
    bronze = open_bronze(spark, data_dir)
    keyed_specs = (spec for spec in TABLES.values() if not spec.aggregation)
    return union_by_name(
        with_labels(
            audit_merge_keys(bronze.read(spec.name), spec), table_name=spec.name
        )
        for spec in keyed_specs
    )


def audit_merge_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of merge key metrics. Keys containing a null count only toward total_rows and null_key_rows.

    Rows with the same key are compared by a 64-bit hash to avoid shuffling their contents.
    """
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = xxhash64(*spec.columns, *(col(name).isNull() for name in spec.columns))
    key_stats = df.groupBy(*spec.merge_keys).agg(
        count("*").alias("key_rows"),
        (F.min(row_hash) != F.max(row_hash)).alias("differ"),
    )
    key_not_null = all_not_null(spec.merge_keys)
    key_rows = col("key_rows")
    metrics = {
        "total_rows": sum_or_zero(key_rows),
        "null_key_rows": sum_or_zero(when(~key_not_null, key_rows)),
        "distinct_keys": count_if(key_not_null),
        "repeated_keys": count_if(key_not_null & (key_rows > 1)),
        "conflicting_keys": count_if(key_not_null & col("differ")),
        "max_rows_per_key": zeroifnull(F.max(when(key_not_null, key_rows))),
    }
    return key_stats.agg(*alias_columns(metrics))


def quality_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw foreign key values with no match in the parent table, and count the child rows for each.

    Values are compared as exact strings, as in every join. Null foreign keys are not orphans.
    """
    orphans = _reference_values(open_bronze(spark, data_dir)).filter("NOT listed")
    return orphans.selectExpr("relation", "value AS missing_value", "child_rows")


def quality_repairable_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys that match exactly one parent key after normalization, with the replacement value.

    IDs and categories may differ in case and surrounding whitespace. Zip prefixes may lack leading zeros or
    have a hyphenated suffix. Orphans that match multiple parent keys are excluded.
    """
    key_values = materialize(
        _reference_values(open_bronze(spark, data_dir)).withColumn(
            "plain", _normalized_value()
        )
    )
    unambiguous_parents = (
        key_values.filter("listed")
        .groupBy("relation", "plain")
        .agg(F.min("value").alias("repaired_value"), count("*").alias("spellings"))
        .filter("spellings = 1")
    )
    repairs = skew_aware_join(
        key_values.filter("NOT listed"),
        unambiguous_parents,
        ["relation", "plain"],
        "inner",
    )
    return repairs.selectExpr(
        "relation", "value AS missing_value", "repaired_value", "child_rows"
    )


def _reference_values(bronze: TableSource) -> DataFrame:
    """Return each non-null key `value` per relation, its `child_rows` count and whether the parent has it (`listed`).

    Child and parent keys of all relations are unioned and aggregated once. This avoids a join and lets hot keys be
    partially aggregated before the shuffle.
    """

    def read_keys(table: str, column: str, is_child: bool) -> DataFrame:
        return bronze.read(table).select(
            col(column).alias("value"), lit(is_child).alias("is_child")
        )

    key_dfs = []
    for name, relation in RELATIONS.items():
        child_keys = read_keys(relation.child, relation.child_column, is_child=True)
        parent_keys = read_keys(relation.parent, relation.parent_column, is_child=False)
        key_dfs.append(with_labels(child_keys.union(parent_keys), relation=name))
    grouped = (
        union_by_name(key_dfs).filter("value IS NOT NULL").groupBy("relation", "value")
    )
    return grouped.agg(
        count_if("is_child").alias("child_rows"),
        bool_or(~col("is_child")).alias("listed"),
    )


def _normalized_value() -> Column:
    """Return `value` normalized for matching, or null if it is blank or an invalid zip prefix."""
    text = nullif(lower(regexp_replace("value", r"^\s+|\s+\z", "")), lit(""))
    digits = nullif(
        regexp_extract(text, rf"^(\d{{1,{ZIP_DIGITS}}})(-\d+)?\z", 1), lit("")
    )
    return when(
        col("relation").isin(*ZIP_RELATIONS), lpad(digits, ZIP_DIGITS, "0")
    ).otherwise(text)
