"""Jobs that validate staged order-item CSV files, exported as one row per physical line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marketplace import TABLES
from tillhouse.plans import intake
from tillhouse.session import run_in_parallel, prepare, temporary_copy
from tillhouse.sources.lake import Lake

ITEM_TYPES = {
    **TABLES["order_items"].columns,
    "price": "double",
    "freight_value": "double",
}


def csv_quarantine_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines so they cannot fail or corrupt a load, and return them with the rejection reason.

    Malformed lines are written to quarantine.staged_lines and valid records to bronze.staged_records.
    """
    lake = Lake(spark, lake_dir)
    lines = _read_staged_lines(spark, data_dir)
    validated_lines = intake.judge_lines(lines, intake.file_headers(lines))
    quarantine_table = lake.quarantine.table("staged_lines")
    bronze_table = lake.bronze.table("staged_records")
    with temporary_copy(
        validated_lines.select("file_id", "line_no", "reason", "line_text")
    ) as validation_results:
        outputs = {
            quarantine_table: validation_results.filter("reason IS NOT NULL"),
            bronze_table: validation_results.filter("reason IS NULL").drop("reason"),
        }
        run_in_parallel(spark, lambda table: table.replace(outputs[table]), outputs)
    return quarantine_table.read()


def csv_align_by_header(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Align valid records from all files to the order-item schema and write them to silver.staged_order_items.

    Uploaders reorder, drop and add columns, so fields are matched by name using each file's header.
    extra_values identifies records with values that were not mapped to the schema.
    """
    table = Lake(spark, lake_dir).silver.table("staged_order_items")
    return table.store(
        intake.align_by_header(_read_staged_lines(spark, data_dir), ITEM_TYPES)
    )


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values, revealing where a single bad value changes a type.

    A column is int, bigint, double or timestamp if every non-empty value in the valid records parses as that type.
    Otherwise it falls back to string.
    """
    return intake.infer_column_types(_read_staged_lines(spark, data_dir))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files whose header differs from the declared order-item schema.

    Each file is listed with its missing, extra or reordered columns and its line count, so that the uploader can be
    notified before the file is loaded.
    """
    return intake.schema_drift(_read_staged_lines(spark, data_dir), list(ITEM_TYPES))


def _read_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = prepare(spark).read.schema(
        "file_id bigint, line_no bigint, line_text string"
    )
    return reader.parquet(f"{data_dir}/staged_csv_lines.parquet")
