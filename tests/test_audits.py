"""Tests for audits and restatements against hand-computed results. The invalid values are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import collect_sorted_rows, write_exports
from tillhouse.deliveries import LIVE_BATCH_ID
from tillhouse.marketplace import TABLES
from tillhouse.quality.amounts import price_outliers, repeated_payment_overcount
from tillhouse.quality.keys import quality_repairable_references, quality_repeated_keys
from tillhouse.quality.orders import quality_status_regressions
from tillhouse.quality.places import quality_misplaced_zips
from tillhouse.quality.values import cleaning_rule_effects
from tillhouse.reports.sales import revenue_restatements
from tillhouse.settings import Rule, index_specs


def test_overcount_includes_only_duplicate_payments(spark, tmp_path):
    payment_rows = [
        ("resent", 1, "10"),
        ("resent", 1, "10"),
        ("resent", 2, "5"),
        ("split", 1, "7"),
        ("split", 2, "7"),
    ]
    payment_rows += [
        ("corrected", None, "100"),
        ("corrected", None, "n/a"),
        (None, 1, "3"),
        (None, 1, "3"),
    ]
    payment_rows += [("no items", 1, "4"), ("no order", 1, "4")] * 2
    payments = [
        dict(zip(("order_id", "payment_sequential", "payment_value"), row))
        for row in payment_rows
    ]
    orders_with_items = [
        {"order_id": key} for key in ("resent", "split", "corrected", None)
    ]
    tables = {
        "orders": [*orders_with_items, {"order_id": "no items"}],
        "order_items": [*orders_with_items, {"order_id": "no order"}],
    }
    result_df = repeated_payment_overcount(
        spark, write_exports(tmp_path, order_payments=payments, **tables)
    )
    assert collect_sorted_rows(result_df) == [
        ("corrected", 1, 100.0, 0.0, 100.0),
        ("resent", 1, 25.0, 15.0, 10.0),
    ]


def test_rule_effects_report_affected_batch_and_ignored_rules(spark, tmp_path):
    rules = (
        Rule("price", "cast_double"),
        Rule("price", "polish"),
        Rule("cost", "rename", new_name="x"),
    )
    rules += (Rule("price", "rename", new_name="cost"),)
    data_dir = write_exports(
        tmp_path,
        order_items=[{"price": "1.5"}, {"price": "1,5", "batch_id": "batch_2"}],
    )
    result_df = cleaning_rule_effects(
        spark, data_dir, index_specs(replace(TABLES["order_items"], rules=rules))
    )
    assert collect_sorted_rows(
        result_df.filter("action = 'cast_double'"), "batch_id", "nulled"
    ) == [("batch_1", 0), ("batch_2", 1)]
    assert collect_sorted_rows(
        result_df.filter("batch_id = 'batch_1'"), "column_name", "action", "ignored"
    ) == [
        ("cost", "rename", True),
        ("price", "cast_double", False),
        ("price", "polish", True),
        ("price", "rename", False),
    ]


def test_only_unresolved_status_regressions_are_reported(spark, tmp_path):
    histories = {
        "stale": ["shipped", "delivered", "approved"],
        "mended": ["delivered", "created", "delivered"],
        "abandoned": ["shipped", "canceled"],
        "blank": ["shipped", None],
    }
    orders = [
        {"order_id": key, "order_status": status}
        for key, statuses in histories.items()
        for status in statuses
    ]
    result_df = quality_status_regressions(
        spark, write_exports(tmp_path, orders=orders)
    )
    assert collect_sorted_rows(result_df) == [
        ("stale", "approved", "delivered", "batch_1")
    ]


def test_duplicate_keys_conflict_when_values_shift_columns_or_null_becomes_empty(
    spark, tmp_path
):
    locations_by_seller = {
        "moved": [("x", None), (None, "x")],
        "recut": [("ab", "c"), ("a", "bc")],
        "emptied": [(None, "x"), ("", "x")],
        "same": [(None, "x"), (None, "x")],
    }
    sellers = [
        {"seller_id": key, "seller_city": city, "seller_state": state}
        for key, locations in locations_by_seller.items()
        for city, state in locations
    ]
    audit_df = quality_repeated_keys(
        spark, write_exports(tmp_path, sellers=sellers)
    ).filter("table_name = 'sellers'")
    assert collect_sorted_rows(audit_df, "repeated_keys", "conflicting_keys") == [
        (4, 3)
    ]


def test_reference_is_repairable_when_normalised_key_matches_exactly_one_parent(
    spark, tmp_path
):
    data_dir = write_exports(
        tmp_path,
        products=[{"product_id": key} for key in ("ab", "cd", "CD", "")],
        order_items=[
            {"product_id": key} for key in ("ab", " AB\t", " AB\t", "Cd", "ef", " ")
        ],
        geolocation=[{"geolocation_zip_code_prefix": "01037"}],
        sellers=[
            {"seller_zip_code_prefix": zip_prefix}
            for zip_prefix in ("1037", "01037-000", "010370", "none")
        ],
    )
    assert collect_sorted_rows(quality_repairable_references(spark, data_dir)) == [
        ("item_product", " AB\t", "ab", 2),
        ("seller_zip", "01037-000", "01037", 1),
        ("seller_zip", "1037", "01037", 1),
    ]


def test_single_outlier_misplaces_zip_prefix(spark, tmp_path):
    """The outlier at latitude 0 shifts the mean by 10 degrees, or 1,112 km along a meridian."""
    latitudes = {
        "sound": [30, 30.1, None],
        "zero": [30, 30, 0],
        "off": [30, 30, 900],
        "hopeless": [900],
    }
    points = [
        {
            "geolocation_zip_code_prefix": zip_prefix,
            "geolocation_lat": latitude,
            "geolocation_lng": 5,
        }
        for zip_prefix, values in latitudes.items()
        for latitude in values
    ]
    result_df = quality_misplaced_zips(
        spark, write_exports(tmp_path, geolocation=points)
    )
    assert collect_sorted_rows(result_df) == [
        ("off", 30, 5, None),
        ("zero", 30, 5, pytest.approx(1112, abs=0.1)),
    ]


def test_price_at_either_threshold_is_not_an_outlier(spark, tmp_path):
    prices = ["0.06", "0.07", "0.35", "0.35", "0.35", "1.75", "1.76"]
    items = [
        {"order_id": str(i), "product_id": "p", "price": price}
        for i, price in enumerate(prices)
    ]
    result_df = price_outliers(spark, write_exports(tmp_path, order_items=items))
    assert collect_sorted_rows(result_df, "price", "median_price", "direction") == [
        (0.06, 0.35, "low"),
        (1.76, 0.35, "high"),
    ]


def test_restatements_track_late_order_price_correction_and_purchase_date_change(
    spark, tmp_path
):
    item = {"order_id": "a", "order_item_id": 1}
    data_dir = write_exports(
        tmp_path,
        order_items=[
            item | {"price": "10"},
            item | {"price": "8", "batch_id": "batch_3"},
        ],
        orders=[
            {
                "order_id": "a",
                "order_purchase_timestamp": purchase_date,
                "batch_id": batch_id,
            }
            for purchase_date, batch_id in (
                ("2023-01-31", "batch_2"),
                ("2023-01-31", "batch_4"),
                ("2023-02-01", LIVE_BATCH_ID),
            )
        ],
    )
    assert collect_sorted_rows(revenue_restatements(spark, data_dir)) == [
        (date(2023, 1, 1), "batch_2", 1, 10.0, 10.0),
        (date(2023, 1, 1), "batch_3", 0, -2.0, 8.0),
        (date(2023, 1, 1), LIVE_BATCH_ID, -1, -8.0, 0.0),
        (date(2023, 2, 1), LIVE_BATCH_ID, 1, 8.0, 8.0),
    ]
