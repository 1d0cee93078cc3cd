"""Declarative table configuration. Adding a source requires only a `TableSpec`, in Python or JSON."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from typing import Any

DIMENSION = "dimension"
FACT = "fact"


@dataclass(frozen=True)
class Rule:
    """A cleaning rule for one column. See `tillhouse.operators.rules` for the supported actions."""

    column: str
    action: str
    default: Any = ""
    old: Any = None
    new: Any = None
    new_name: str | None = None

    def __post_init__(self) -> None:
        if self.action == "rename" and not self.new_name:
            raise ValueError(f"Renaming {self.column} needs new_name")
        if self.action == "replace_value" and self.old is None:
            raise ValueError(
                f"Replacing a value of {self.column} needs old; use fill_null for nulls"
            )


@dataclass(frozen=True)
class Lookup:
    """Join `table` using the join keys in `on`, then fill nulls with the defaults in `fill`."""

    table: str
    on: tuple[str, ...]
    how: str = "left"
    fill: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Aggregation:
    """Aggregate to one row per `group_by` key; `measures` maps each value column to avg, first, min, max or sum."""

    group_by: tuple[str, ...]
    measures: Mapping[str, str]

    def __post_init__(self) -> None:
        unknown = set(self.measures.values()) - {"avg", "first", "min", "max", "sum"}
        if unknown:
            raise ValueError(f"Unknown aggregate functions: {sorted(unknown)}")


@dataclass(frozen=True)
class TableSpec:
    """Configuration for a source table: its file, raw schema and Silver transformations.

    Dimensions arrive once, in the first batch; facts arrive in every batch. `dedup_keys` identify versions of the
    same record, and `merge_keys` match the stored rows that an upsert replaces. Within a batch, the latest version
    is the one with the greatest `order_by` values, with ties broken by the highest source line number.

    `multi_line` allows line breaks inside quoted CSV fields. With `infer_types`, undeclared columns get the
    narrowest type that fits all their values, at the cost of an extra pass; otherwise they remain strings.
    """

    name: str
    kind: str
    source_file: str
    columns: Mapping[str, str] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    lookup: Lookup | None = None
    aggregation: Aggregation | None = None
    dedup_keys: tuple[str, ...] = ()
    merge_keys: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    multi_line: bool = False
    infer_types: bool = False

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} cannot be a table name")
        if self.kind not in (DIMENSION, FACT):
            raise ValueError(
                f"{self.name}: kind must be {DIMENSION!r} or {FACT!r}, not {self.kind!r}"
            )

    @property
    def is_fact(self) -> bool:
        return self.kind == FACT

    @property
    def position(self) -> tuple[str, ...]:
        """The sort columns that order a record's versions from oldest to latest."""
        return ("batch_id", *self.order_by, "line_no")

    @property
    def merge_keys_repeat(self) -> bool:
        """Whether Silver can contain multiple rows with the same merge key."""
        return not self.dedup_keys or not set(self.dedup_keys) <= set(self.merge_keys)


Specs = Mapping[str, TableSpec]


def index_specs(*specs: TableSpec) -> dict[str, TableSpec]:
    """Index table specs by name, rejecting duplicate names and cyclic lookup dependencies."""
    by_name = {spec.name: spec for spec in specs}
    if len(by_name) < len(specs):
        raise ValueError("A table is declared twice")
    build_order(by_name)
    return by_name


def build_order(specs: Specs) -> list[list[str]]:
    """Return groups of table names in topological order; each group's lookups depend only on earlier groups."""
    sorter = TopologicalSorter(
        {
            name: [spec.lookup.table] if spec.lookup else []
            for name, spec in specs.items()
        }
    )
    sorter.prepare()
    groups = []
    while ready := sorter.get_ready():
        groups.append([name for name in ready if name in specs])
        sorter.done(*ready)
    return groups


def fact_names(specs: Specs) -> list[str]:
    """Return the names of the fact tables, which arrive in every batch."""
    return [name for name, spec in specs.items() if spec.is_fact]


def specs_from_dicts(tables: Mapping[str, Mapping[str, Any]]) -> dict[str, TableSpec]:
    """Build table specs from plain dictionaries, such as parsed JSON, whose keys match the dataclass fields."""
    return index_specs(
        *(_spec_from_dict(name, dict(fields)) for name, fields in tables.items())
    )


def _spec_from_dict(name: str, fields: dict[str, Any]) -> TableSpec:
    fields["rules"] = tuple(Rule(**rule) for rule in fields.get("rules", ()))
    if lookup := fields.get("lookup"):
        fields["lookup"] = Lookup(**{**lookup, "on": _to_column_names(lookup["on"])})
    if aggregation := fields.get("aggregation"):
        fields["aggregation"] = Aggregation(
            _to_column_names(aggregation["group_by"]), aggregation["measures"]
        )
    for field_name in ("dedup_keys", "merge_keys", "order_by"):
        fields[field_name] = _to_column_names(fields.get(field_name, ()))
    return TableSpec(name, **fields)


def _to_column_names(columns: str | Iterable[str]) -> tuple[str, ...]:
    return (columns,) if isinstance(columns, str) else tuple(columns)
