"""Shared helpers for corpus operators: reading tables, building document keys and joining results to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import prepare

# In Spark regexes, whitespace is ASCII only: space, and the characters from tab to carriage return.
WORD_PATTERN = r"\S++"
WHITESPACE_PATTERN = r"\s++"

# Defaults, applied only when not already set on the session.
CORPUS_SETTINGS = {
    # Text lengths vary too much for a row limit to bound Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    # Each step is materialized before the next reads it, so shuffle file cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Apply default settings that limit memory and disk usage on long texts. They do not affect results."""
    return prepare(spark, CORPUS_SETTINGS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return configure_corpus_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build the key used to identify and sort documents.

    The key depends only on the row, so a task retried after executor loss produces the same keys.
    """
    return document_key_from_parts(
        col("doc_id").cast("long"), xxhash64("text", *extra_columns)
    )


def document_key_from_parts(doc_id: Column, text_hash: Column) -> Column:
    """Rebuild a `document_key` from the two columns that represent it in a shuffle."""
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join `results`, which must have at most one row per `key`, onto `docs`. Unmatched documents get nulls."""
    join_key = _unused_column_name(docs)
    keyed_docs = docs.withColumn(join_key, document_key() if key is None else key)
    results = results.withColumnRenamed("key", join_key)
    return skew_aware_join(
        keyed_docs.drop(*results.drop(join_key).columns), results, join_key
    ).drop(join_key)


def with_struct_fields(
    docs: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add the named fields of a struct to `docs` as top-level columns."""
    temp_col = _unused_column_name(docs)
    return (
        docs.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of `docs` for each `key` in `keys`."""
    join_key = _unused_column_name(docs)
    matched = skew_aware_join(
        docs.withColumn(join_key, document_key()),
        keys.select(col("key").alias(join_key)),
        join_key,
        "left_semi",
    )
    return matched.dropDuplicates([join_key]).drop(join_key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. A plain column inside a lambda is re-evaluated for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _unused_column_name(docs: DataFrame) -> str:
    """Return a column name longer than any existing one, so it cannot collide."""
    return "_spare".ljust(max(map(len, docs.columns)) + 1, "_")
