"""Tests that sketch-based reports stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import collect_records, collect_sorted_rows, run_reference_query
from tillhouse.marketplace import TABLES
from tillhouse.quality.values import approx_column_profile
from tillhouse.reports.customers import approx_distinct_buyers
from tillhouse.reports.delivery import approx_delivery_percentiles
from tillhouse.reports.products import approx_best_selling_products


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, sample_root):
    return odd_dir if request.param == "odd" else str(sample_root / "sf0.01")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_distinct_buyers(spark, data_dir):
    buyers = defaultdict(list)
    for line in collect_records(run_reference_query(data_dir, "categorised_lines")):
        if line["customer_id"] is not None and line["purchased"]:
            category = line["category"]
            month = line["purchased"].date().replace(day=1)
            groups = [
                ("category_month", category, month),
                ("category", category, None),
                ("month", None, month),
                ("all", None, None),
            ]
            for group in groups:
                buyers[group].append(line["customer_id"])
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_distinct_buyers(spark, data_dir))
    }
    assert actual == {
        group: (len(ids), approx_count(len(set(ids)))) for group, ids in buyers.items()
    }
    assert spark.table("gold.buyer_sketches").count() == sum(
        group[0] == "category_month" for group in buyers
    )


def test_delivery_percentiles(spark, data_dir):
    states = dict(
        collect_sorted_rows(
            run_reference_query(data_dir, "silver_customers"),
            "customer_id",
            "customer_state",
        )
    ) | {None: None}
    durations = defaultdict(list)
    for order in collect_records(run_reference_query(data_dir, "silver_orders")):
        start = order["order_purchase_timestamp"]
        end = order["order_delivered_customer_date"]
        if order["order_id"] is not None and start and end:
            durations[states.get(order["customer_id"])].append(
                int((end - start).total_seconds())
            )
    actual = collect_sorted_rows(approx_delivery_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        state: len(seconds) for state, seconds in durations.items()
    }
    for state, count, *estimates in actual:
        seconds = sorted(durations[state])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(seconds, estimate) <= (quantile + 0.01) * count
            assert bisect_right(seconds, estimate) >= (quantile - 0.01) * count


def test_best_selling_products(spark, data_dir):
    units = Counter(
        row["product_id"]
        for row in collect_records(run_reference_query(data_dir, "silver_order_items"))
    )
    units.pop(None, None)
    total = units.total()
    actual = collect_sorted_rows(approx_best_selling_products(spark, data_dir))
    assert {product for product, count in units.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for product, estimate, reported_total in actual:
        assert (
            units[product] >= 0.001 * total
            and abs(estimate - units[product]) <= 0.001 * total
        )
        assert reported_total == total


def test_column_profile(spark, data_dir):
    values_by_column = defaultdict(list)
    for cell in collect_records(run_reference_query(data_dir, "raw_cells")):
        values_by_column[cell["table_name"], cell["column_name"]].append(cell["cell"])
    expected = {}
    for (table, column), values in values_by_column.items():
        distinct_values = {value for value in values if value is not None}
        max_length = (
            max(map(len, distinct_values))
            if TABLES[table].columns[column] == "string"
            else None
        )
        expected[table, column] = (
            len(values),
            values.count(None),
            max_length,
            approx_count(len(distinct_values)),
        )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_column_profile(spark, data_dir))
    } == expected
