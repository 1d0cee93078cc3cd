"""Jobs that build Silver tables from raw exports. The cleaning rules are declared in `tillhouse.marketplace`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.deliveries import METADATA_COLUMNS, ALL_BATCH_IDS, FIRST_BATCH
from tillhouse.marketplace import UNKNOWN
from tillhouse.operators.columns import count_rows, with_labels, union_by_name
from tillhouse.plans.merge import merge_batch
from tillhouse.plans.silver import open_bronze, rebuild_silver
from tillhouse.settings import FACT, Lookup, Rule, TableSpec, index_specs
from tillhouse.sources.exports import Exports
from tillhouse.sources.lake import Lake, BatchFilteredSource

# A source outside the nine marketplace tables, with typed columns and a lookup table that is not stored in Silver.
WHOLESALE_LINES_SPEC = TableSpec(
    "lineitem",
    FACT,
    "lineitem.parquet",
    rules=(
        Rule("l_orderkey", "rename", new_name="o_orderkey"),
        Rule("l_suppkey", "cast_string"),
        Rule("l_quantity", "cast_int"),
        Rule("l_returnflag", "upper_trim"),
        Rule("l_returnflag", "replace_value", old="N", new="none"),
        Rule("l_returnflag", "fill_null", default=UNKNOWN),
    ),
    lookup=Lookup(
        "orders", on=("o_orderkey",), how="inner", fill={"o_orderpriority": UNKNOWN}
    ),
)


def read_business_view(lake: Lake, table_name: str) -> DataFrame:
    """Read a Silver table without its metadata columns. Fact tables keep batch_id, each row's source batch."""
    df = lake.silver.read(table_name).drop(*METADATA_COLUMNS)
    return df if lake.specs[table_name].is_fact else df.drop("batch_id")


def silver_run_all(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine Silver tables and return each table's Bronze and Silver row counts.

    The difference is the number of rows removed by deduplication or, for geolocation, by aggregation.
    """
    report = rebuild_silver(
        Lake(spark, lake_dir), open_bronze(spark, data_dir, audited=True)
    )
    results = report.raise_on_failure().by_table
    bronze = open_bronze(spark, data_dir)

    def get_row_counts(name: str) -> DataFrame:
        silver_count = lit(results[name].rows).cast("bigint")
        return count_rows(bronze.read(name), "bronze_rows", table_name=name).withColumn(
            "silver_rows", silver_count
        )

    return union_by_name(map(get_row_counts, results))


def silver_category_translation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver category translations, keeping the last English name listed for each product category."""
    return _build_silver_table(spark, data_dir, lake_dir, "category_translation")


def silver_geolocation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver geolocation: one row per zip prefix, with mean coordinates and the first record's city and state.

    Prefixes are strings, so '01037' and '1037' are distinct. Outlier coordinates are included in the mean;
    `quality_misplaced_zips` reports the affected prefixes.
    """
    return _build_silver_table(spark, data_dir, lake_dir, "geolocation")


def silver_sellers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver sellers, with city and state normalised.

    Deduplication keeps the last record per seller. The zip prefix stays a string to preserve leading zeros.
    """
    return _build_silver_table(spark, data_dir, lake_dir, "sellers")


def silver_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver customers, with city and state normalised.

    Deduplication keeps the last record per customer. The zip prefix stays a string to preserve leading zeros.
    """
    return _build_silver_table(spark, data_dir, lake_dir, "customers")


def silver_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver products, with corrected column names and English category names.

    Deduplication keeps the last record per product. Missing categories and translations default to 'unknown'.
    """
    return _build_silver_table(spark, data_dir, lake_dir, "products")


def silver_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver orders, keeping the latest version of each order and parsing its five timestamp columns.

    Live rows are included. Unparseable timestamps become null and the row is retained.
    """
    return _build_silver_table(spark, data_dir, lake_dir, "orders")


def silver_order_items(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver order items, keeping the latest version of each item and casting price and freight to numbers.

    Orphaned items and negative or extreme amounts are retained. Unparseable amounts become null.
    """
    return _build_silver_table(spark, data_dir, lake_dir, "order_items")


def silver_order_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver payments, with a normalised type and numeric value and installments. Duplicates are retained."""
    return _build_silver_table(spark, data_dir, lake_dir, "order_payments")


def silver_order_reviews(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Silver reviews, parsing scores and timestamps and filling missing comments with empty strings.

    Only the latest record per review_id is kept, even across orders. Scores outside 1 to 5 are left unchanged.
    """
    return _build_silver_table(spark, data_dir, lake_dir, "order_reviews")


def configured_new_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a Silver table from configuration alone: wholesale order lines enriched with their order priority."""
    specs = index_specs(WHOLESALE_LINES_SPEC)
    lake = Lake(spark, lake_dir, specs)
    rebuild_silver(lake, Exports(spark, data_dir, specs, prefix="")).raise_on_failure()
    return lake.silver.read(WHOLESALE_LINES_SPEC.name).select(
        "o_orderkey",
        "l_linenumber",
        "l_suppkey",
        "l_quantity",
        "l_returnflag",
        "o_orderpriority",
    )


def silver_time_travel(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarise orders by status as of each batch, using time travel over five versions of Silver orders.

    Each version after the first stores only the changes from its batch.
    """
    lake = Lake(spark, lake_dir)
    bronze = open_bronze(spark, data_dir, audited=True)
    table, versions = lake.silver.table("orders"), []
    for batch_id in ALL_BATCH_IDS:
        batch_source = BatchFilteredSource(bronze, (batch_id,))
        if batch_id == FIRST_BATCH:
            rebuild_silver(lake, batch_source, ["orders"]).raise_on_failure()
        else:
            merge_batch(lake, "orders", batch_source.read("orders"))
        versions.append(table.snapshot().number)

    snapshots = union_by_name(
        with_labels(table.read(version), version=index)
        for index, version in enumerate(versions, start=1)
    )
    return snapshots.groupBy("version", "order_status").agg(
        count("*").alias("order_count"),
        count("order_delivered_customer_date").alias("delivered_count"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def _build_silver_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None, table_name: str
) -> DataFrame:
    lake = Lake(spark, lake_dir)
    rebuild_silver(
        lake, open_bronze(spark, data_dir, audited=True), [table_name]
    ).raise_on_failure()
    return read_business_view(lake, table_name)
