from graphlib import CycleError

import pytest

from tillhouse.deliveries import resolve_batch_id
from tillhouse.marketplace import TABLES
from tillhouse.settings import (
    FACT,
    Aggregation,
    Lookup,
    Rule,
    TableSpec,
    build_order,
    index_specs,
    specs_from_dicts,
)


def test_lookup_table_is_built_before_dependent_table():
    first_stage, second_stage = build_order(TABLES)
    assert "category_translation" in first_stage and second_stage == ["products"]


def test_parses_table_specs_from_dicts():
    config = {
        "kind": "fact",
        "source_file": "returns.csv",
        "rules": [{"column": "why", "action": "fill_null", "default": "none"}],
        "lookup": {"table": "orders", "on": "order_id", "how": "inner"},
        "aggregation": {"group_by": ["why"], "measures": {"refund": "avg"}},
        "merge_keys": ["order_id"],
    }
    assert specs_from_dicts({"returns": config})["returns"] == TableSpec(
        "returns",
        FACT,
        "returns.csv",
        rules=(Rule("why", "fill_null", default="none"),),
        lookup=Lookup("orders", ("order_id",), "inner"),
        aggregation=Aggregation(("why",), {"refund": "avg"}),
        merge_keys=("order_id",),
    )


@pytest.mark.parametrize(
    "mistake",
    [
        lambda: Rule("x", "rename"),
        lambda: Rule("x", "replace_value", new="y"),
        lambda: Aggregation(("x",), {"y": "mode"}),
        lambda: TableSpec("a b", FACT, "a.csv"),
        lambda: TableSpec("a", "view", "a.csv"),
        lambda: index_specs(TABLES["orders"], TABLES["orders"]),
    ],
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        mistake()


def test_rejects_circular_lookups():
    with pytest.raises(CycleError):
        index_specs(
            *(
                TableSpec(name, FACT, "x.csv", lookup=Lookup(other, ("id",)))
                for name, other in ("ab", "ba")
            )
        )


def test_resolves_numeric_and_live_batch_ids():
    assert [resolve_batch_id(batch) for batch in (1, "4", "live")] == [
        "batch_1",
        "batch_4",
        "live_stream",
    ]
