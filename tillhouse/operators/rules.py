"""Declarative cleaning rules, compiled into a single projection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, initcap, lit, trim, upper, when

from tillhouse.functions.parsing import read_amount, read_time, read_whole_number
from tillhouse.operators.columns import column_named
from tillhouse.settings import Rule


class MissingColumnError(ValueError):
    """Raised when a rule references a column that does not exist at that step."""


@dataclass(frozen=True)
class TypedColumn:
    """A column expression and its SQL type, which determines how the next rule handles it."""

    value: Column
    type: str


Action = Callable[[TypedColumn, Rule], TypedColumn]


def _make_conversion(dtype: str, parse_text: Callable[[Column], Column]) -> Action:
    def convert(column: TypedColumn, _: Rule) -> TypedColumn:
        return TypedColumn(
            (
                parse_text(column.value)
                if column.type == "string"
                else column.value.try_cast(dtype)
            ),
            dtype,
        )

    return convert


def _fill_null(column: TypedColumn, rule: Rule) -> TypedColumn:
    return TypedColumn(
        coalesce(column.value, lit(rule.default).try_cast(column.type)), column.type
    )


def _replace_value(column: TypedColumn, rule: Rule) -> TypedColumn:
    is_match = column.value == lit(rule.old).try_cast(column.type)
    return TypedColumn(
        when(is_match, lit(rule.new).cast(column.type)).otherwise(column.value),
        column.type,
    )


# Conversions return null for values they cannot parse.
CONVERSIONS: dict[str, Action] = {
    "cast_double": _make_conversion("double", read_amount),
    "cast_int": _make_conversion("int", read_whole_number),
    "to_timestamp": _make_conversion("timestamp", read_time),
}

# Trimming removes spaces only, not tabs or non-breaking spaces. "rename" is omitted because it changes no values.
ACTIONS: dict[str, Action] = {
    "initcap_trim": lambda column, _: TypedColumn(
        initcap(trim(column.value)), "string"
    ),
    "upper_trim": lambda column, _: TypedColumn(upper(trim(column.value)), "string"),
    "cast_string": lambda column, _: TypedColumn(column.value.cast("string"), "string"),
    **CONVERSIONS,
    "fill_null": _fill_null,
    "replace_value": _replace_value,
}


def apply_rules(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Apply rules in order, each to the output of the previous one.

    Unknown actions and renames of missing columns are skipped (see `get_skipped_rule_warnings`). Any other rule
    on a missing column raises `MissingColumnError`.
    """
    columns = _typed_columns(df)
    for rule in rules:
        columns = _apply_rule(columns, rule)
    return df.select(*(column.value.alias(name) for name, column in columns.items()))


def rule_steps(
    df: DataFrame, rules: Iterable[Rule]
) -> Iterator[tuple[Rule, TypedColumn, TypedColumn]]:
    """Yield each rule with its before and after expressions on the raw `df` (null for renames and unknown actions)."""
    columns = _typed_columns(df)
    null_col = TypedColumn(lit(None).cast("string"), "string")
    for rule in rules:
        before = columns
        columns = _apply_rule(columns, rule)
        yield (
            (rule, before[rule.column], columns[rule.column])
            if rule.action in ACTIONS
            else (rule, null_col, null_col)
        )


def get_skipped_rule_warnings(
    column_names: Iterable[str], rules: Iterable[Rule]
) -> list[str]:
    """Return a warning for each rule that `apply_rules` would skip on a table with these columns."""
    names, warnings = set(column_names), []
    for rule in rules:
        if rule.action == "rename" and rule.column in names:
            names = names - {rule.column} | {rule.new_name}
        elif rule.action == "rename":
            warnings.append(f"no column {rule.column} to rename")
        elif rule.action not in ACTIONS:
            warnings.append(
                f"unknown action {rule.action!r} on {rule.column} was ignored"
            )
    return warnings


def _typed_columns(df: DataFrame) -> dict[str, TypedColumn]:
    return {
        name: TypedColumn(column_named(name), data_type)
        for name, data_type in df.dtypes
    }


def _apply_rule(columns: dict[str, TypedColumn], rule: Rule) -> dict[str, TypedColumn]:
    if rule.action == "rename":
        if rule.column in columns and rule.new_name in columns.keys() - {rule.column}:
            raise ValueError(
                f"Cannot rename {rule.column}: there already is a column {rule.new_name}"
            )
        return {
            rule.new_name if name == rule.column else name: column
            for name, column in columns.items()
        }
    if rule.action not in ACTIONS:
        return columns
    if rule.column not in columns:
        raise MissingColumnError(
            f"Rule {rule.action} needs the column {rule.column}; found {', '.join(columns)}"
        )
    return columns | {rule.column: ACTIONS[rule.action](columns[rule.column], rule)}
