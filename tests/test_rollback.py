"""Tests for rolling back a batch from a lake with all layers built. All records are synthetic."""

from tests.bulk import (
    ID_BYTES,
    assert_gold_consistent_with_bronze,
    generate_bulk_dataset,
    populate_bronze,
    populate_layers,
    synthetic_id,
)
from tests.support import collect_sorted_rows, measure_shuffle_bytes
from tillhouse.plans.gold import FACT_TABLE
from tillhouse.plans.rollback import diff_fact_lines, roll_back_batch


def build_rollback_dataset():
    """Build data where batch 2 updates an item, adds an item and a payment, cancels an order and reassigns a review."""
    dataset = generate_bulk_dataset()
    orders = [
        {"order_id": synthetic_id("order", i), "batch_id": "batch_2"}
        for i in range(1, 6)
    ]
    dataset["order_items"] += [
        orders[0] | {"order_item_id": 1, "price": "99"},
        orders[1] | {"order_item_id": None},
    ]
    dataset["order_payments"].append(
        orders[2] | {"payment_sequential": 1, "payment_value": "5"}
    )
    dataset["orders"].append(orders[3] | {"order_status": "canceled"})
    dataset["order_reviews"].append(orders[4] | {"review_id": "r", "review_score": "1"})
    return dataset


def test_fact_diff_shuffles_only_lines_of_changed_orders(spark, lake, tmp_path):
    populate_layers(lake, tmp_path / "exports", build_rollback_dataset())
    before_df = lake.gold.read(FACT_TABLE)
    roll_back_batch(lake, 2).raise_on_failure()
    assert_gold_consistent_with_bronze(lake)

    def run_diff():
        changes_df = diff_fact_lines(before_df, lake.gold.read(FACT_TABLE))
        assert collect_sorted_rows(changes_df, "change") == [("changed",)] * 81 + [
            ("removed",)
        ]

    assert 0 < measure_shuffle_bytes(spark, run_diff) < ID_BYTES / 2


def test_rollback_propagates_pending_bronze_rows_to_silver_and_gold(lake, tmp_path):
    populate_layers(lake, tmp_path / "exports", build_rollback_dataset())
    late_item = {
        "order_id": synthetic_id("order", 9),
        "order_item_id": 77,
        "batch_id": "batch_4",
    }
    populate_bronze(lake, tmp_path / "late", {"order_items": [late_item]})
    roll_back_batch(lake, 2).raise_on_failure()
    assert lake.gold.read(FACT_TABLE).filter("order_item_id = 77").count() == 1
