"""Helpers for referencing and aliasing columns and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, so a dot in a CSV header is not parsed as struct field access."""
    return col(quoted(name))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return reduce(and_, (column_named(name).isNotNull() for name in names))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def to_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(rows: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal label columns that identify `rows` after a union."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def count_rows(rows: DataFrame, count_col: str, **labels: str | int) -> DataFrame:
    """Return the row count as a single labeled row, even when `rows` is empty."""
    return with_labels(rows.agg(count("*").alias(count_col)), **labels)
