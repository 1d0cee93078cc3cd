"""Data quality checks for column values: Bronze profiling, parse failures and the effects of cleaning rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    when,
)

from tillhouse.functions.sketches import distinct_sketch
from tillhouse.marketplace import TABLES
from tillhouse.operators.columns import with_labels, alias_columns, union_by_name
from tillhouse.operators.rules import CONVERSIONS, get_skipped_rule_warnings, rule_steps
from tillhouse.plans.silver import open_bronze
from tillhouse.session import run_in_parallel
from tillhouse.settings import Specs, TableSpec, fact_names
from tillhouse.sources.lake import Lake


def quality_unreadable_values(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the values that Silver's type conversions silently turn into null, by column and batch.

    Affected raw rows are copied to quarantine.unreadable_NAME, with the failing columns listed in faulty_columns.
    """
    lake = Lake(spark, lake_dir)
    bronze = open_bronze(spark, data_dir)

    def audit_table(name: str) -> DataFrame:
        raw_df, spec = bronze.read(name), lake.specs[name]
        quarantined_df = lake.quarantine.table(f"unreadable_{name}").store(
            find_unparseable_rows(raw_df, spec)
        )
        return with_labels(
            _count_unparseable_values(raw_df, quarantined_df, spec), table_name=name
        )

    return union_by_name(run_in_parallel(spark, audit_table, fact_names(lake.specs)))


def find_unparseable_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return raw rows where a conversion turns a value into null, listing the failing columns in faulty_columns."""
    failure_conditions = {
        rule.column: before.value.isNotNull() & after.value.isNull()
        for rule, before, after in rule_steps(df, spec.rules)
        if rule.action in CONVERSIONS
    }
    failed_columns = [
        when(condition, column) for column, condition in failure_conditions.items()
    ]
    return df.filter(coalesce(*failed_columns).isNotNull()).withColumn(
        "faulty_columns", array_compact(array(*failed_columns))
    )


def cleaning_rule_effects(
    spark: SparkSession, data_dir: str, specs: Specs = TABLES
) -> DataFrame:
    """Count the raw values that each configured cleaning rule fills, sets to null or rewrites, by batch.

    A spike between batches indicates a source format change, and a rule that never has an effect can be removed.
    Type-only changes do not count as rewrites. `ignored` flags rules that are skipped because they use an unknown
    action or rename a missing column.
    """
    bronze = open_bronze(spark, data_dir)

    def count_rule_effects(spec: TableSpec) -> DataFrame:
        df = bronze.read(spec.name)
        cumulative_skips = [
            len(get_skipped_rule_warnings(df.columns, spec.rules[:count]))
            for count in range(len(spec.rules) + 1)
        ]
        metrics = [
            {
                "column_name": lit(rule.column),
                "action": lit(rule.action),
                "ignored": lit(cumulative_skips[index + 1] > cumulative_skips[index]),
                "total_rows": F.count("*"),
                "filled": count_if(before.value.isNull() & after.value.isNotNull()),
                "nulled": count_if(before.value.isNotNull() & after.value.isNull()),
                "rewritten": count_if(
                    before.value != after.value
                    if before.type == after.type
                    else lit(False)
                ),
            }
            for index, (rule, before, after) in enumerate(rule_steps(df, spec.rules))
        ]
        return with_labels(
            _aggregate_and_unpivot(df, ["batch_id"], metrics), table_name=spec.name
        )

    return union_by_name(
        count_rule_effects(spec) for spec in specs.values() if spec.rules
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column in one pass: null count, maximum string length and approximate distinct count.

    Useful as a first check of a batch and for tracking source drift over time. Values are profiled before cleaning,
    and empty strings do not count as null.
    """
    bronze = open_bronze(spark, data_dir)

    def profile_table(spec: TableSpec) -> DataFrame:
        metrics = [
            {
                "column_name": lit(name),
                "total_rows": F.count("*"),
                "null_values": count_if(col(name).isNull()),
                "max_length": (
                    F.max(length(name))
                    if data_type == "string"
                    else lit(None).cast("int")
                ),
                "distinct_values": hll_sketch_estimate(distinct_sketch(name)),
            }
            for name, data_type in spec.columns.items()
        ]
        return with_labels(
            _aggregate_and_unpivot(bronze.read(spec.name), [], metrics),
            table_name=spec.name,
        )

    return union_by_name(profile_table(spec) for spec in TABLES.values())


def _count_unparseable_values(
    raw_df: DataFrame, quarantined_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count parse failures over the union of raw and quarantined rows, to avoid parsing values twice."""
    is_raw = col("faulty_columns").isNull()
    metrics = []
    for column in (rule.column for rule in spec.rules if rule.action in CONVERSIONS):
        unparseable_value = when(array_contains("faulty_columns", column), col(column))
        metrics.append(
            {
                "column_name": lit(column),
                "total_rows": count_if(is_raw),
                "null_values": count_if(is_raw & col(column).isNull()),
                "unreadable_values": F.count(unparseable_value),
                "least_unreadable": F.min(unparseable_value),
            }
        )
    counts = _aggregate_and_unpivot(
        union_by_name([raw_df, quarantined_df]), ["batch_id"], metrics
    )
    return counts.select("column_name", "batch_id", *list(metrics[0])[1:])


def _aggregate_and_unpivot(
    df: DataFrame, keys: list[str], metric_sets: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates in a single pass, returning one row per group and set."""
    metrics_array = array(*(struct(*alias_columns(metrics)) for metrics in metric_sets))
    return (
        df.groupBy(*keys)
        .agg(metrics_array.alias("entries"))
        .select(*keys, inline("entries"))
    )
