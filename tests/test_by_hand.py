"""Boundary tests for reports and CSV validation against hand-computed results. The invalid values are synthetic."""

from datetime import date, datetime

from tests.support import collect_sorted_rows, write_exports
from tillhouse.deliveries import LIVE_BATCH_ID
from tillhouse.jobs.intake import (
    csv_align_by_header,
    csv_infer_column_types,
    csv_quarantine_lines,
    csv_schema_drift,
)
from tillhouse.jobs.merge import order_status_history
from tillhouse.quality.amounts import layer_reconciliation, payment_reconciliation
from tillhouse.quality.orders import late_arrival_report
from tillhouse.reports.customers import customer_rfm_scores
from tillhouse.reports.products import product_abc_classes
from tillhouse.reports.sellers import seller_rolling_scorecard
from tillhouse.reports.settlement import seller_monthly_settlement

ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,price,freight_value"


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def staged(data_dir, *files):
    lines = [
        (file_id, 10 + i, text)
        for file_id, file in enumerate(files)
        for i, text in enumerate(file)
    ]
    return write_exports(data_dir, staged=table("file_id line_no line_text", *lines))


def build_single_item_orders(columns, *line_items):
    """Build one order per line item from rows that combine order and item columns."""
    rows = [
        row | {"order_id": str(i)} for i, row in enumerate(table(columns, *line_items))
    ]
    return {"orders": rows, "order_items": rows}


def test_quarantined_line_gets_first_matching_reason(spark, tmp_path):
    lines = ["\ufeffa,b\r", "\r", "a,b", 'x"', "x", "x,y,", '"x,""y""",', "A,b"]
    assert collect_sorted_rows(
        csv_quarantine_lines(spark, staged(tmp_path, lines, ['a,"b', "", 'a,"b']))
    ) == [
        (0, 11, "blank", "\r"),
        (0, 12, "repeated_header", "a,b"),
        (0, 13, "bad_quotes", 'x"'),
        (0, 14, "too_few_fields", "x"),
        (0, 15, "too_many_fields", "x,y,"),
        (1, 11, "bad_header", ""),
        (1, 12, "bad_header", 'a,"b'),
    ]


def test_alignment_uses_first_duplicate_column_and_counts_others_as_extra(
    spark, tmp_path
):
    lines = [
        " PRICE ,order_id,price,note,order_item_id",
        '1e1," a,b ",7,n,2.0',
        'n/a,"",,,-3',
    ]
    assert collect_sorted_rows(csv_align_by_header(spark, staged(tmp_path, lines))) == [
        (0, 11, " a,b ", None, None, None, 10.0, None, 2),
        (0, 12, None, -3, None, None, None, None, 0),
    ]


def test_type_inference_widens_on_single_value_and_ignores_rejected_lines(
    spark, tmp_path
):
    lines = [
        "a,b,c,d,e,f",
        "1,1,1,2023-01-01,2023-02-28,",
        "2147483647,2147483648,9223372036854775808,,2023-02-29,",
    ]
    actual = collect_sorted_rows(
        csv_infer_column_types(spark, staged(tmp_path, [*lines, "x"]))
    )
    expected = [
        (2, "int"),
        (2, "bigint"),
        (2, "double"),
        (1, "timestamp"),
        (2, "string"),
        (0, "string"),
    ]
    assert [row[3:] for row in actual] == expected


def test_schema_drift_ignores_header_case_whitespace_and_duplicates(spark, tmp_path):
    compatible_file = [f"\ufeff {ITEM_HEADER.upper()},,price\r", "x"]
    drifted_file = ["price,z,order_id,order_item_id,product_id,B", "x", ""]
    assert collect_sorted_rows(
        csv_schema_drift(
            spark, staged(tmp_path, compatible_file, drifted_file, ['"order_id'])
        )
    ) == [
        (1, "freight_value,seller_id", "b,z", True, 2),
        (2, ",".join(sorted(ITEM_HEADER.split(","))), "", False, 0),
    ]


def test_recurring_status_starts_new_period_and_duplicates_count_once(spark, tmp_path):
    days = [datetime(2023, 1, day) for day in range(1, 7)]
    order_versions = [
        ("a", 1, "new", days[0]),
        ("a", 1, "new", days[0]),
        ("a", 2, None, days[3]),
        ("a", 3, None, days[4]),
    ]
    order_versions += [("a", 4, "new", days[2]), (None, 5, "new", days[5])]
    data_dir = write_exports(
        tmp_path,
        orders=table("order_id line_no order_status arrived_at", *order_versions),
    )
    assert collect_sorted_rows(order_status_history(spark, data_dir)) == [
        ("a", 1, "new", 1, days[0], days[3], False),
        ("a", 2, None, 2, days[3], days[2], False),
        ("a", 3, "new", 1, days[2], None, True),
    ]


def test_layer_reconciliation_assigns_one_outcome_per_row_and_treats_null_as_key(
    spark, tmp_path
):
    items = [
        ("a", 1, "10"),
        ("a", 1, "10"),
        ("a", 2, "n/a"),
        (None, 3, "1"),
        (None, 4, "2"),
        ("orphan", 5, "4"),
    ]
    orders = table("order_id", ["a"], [None])
    data_dir = write_exports(
        tmp_path, orders=orders, order_items=table("order_id line_no price", *items)
    )
    assert [
        row[1:] for row in collect_sorted_rows(layer_reconciliation(spark, data_dir))
    ] == [
        ("copy", 1, 0, 10.0),
        ("in_gold", 1, 1, 0.0),
        ("no_order", 2, 0, 6.0),
        ("superseded", 2, 0, 11.0),
    ]


def test_payments_reconcile_to_the_cent_and_outcomes_follow_precedence(spark, tmp_path):
    items = [(key, "0.1", "0.2") for key in ("over", "settled", "under")] + [
        ("gap", "5", None),
        ("unpaid", None, None),
    ]
    payments = [
        ("settled", "9"),
        ("settled", "0.3"),
        ("over", "0.31"),
        ("under", "0.29"),
        ("gap", "5"),
        ("bare", "x"),
    ]
    data_dir = write_exports(
        tmp_path,
        order_items=table("order_id price freight_value", *items),
        order_payments=table("order_id payment_value", *payments),
    )
    assert collect_sorted_rows(
        payment_reconciliation(spark, data_dir), "order_id", "difference", "outcome"
    ) == [
        ("bare", None, "no_items"),
        ("gap", 0.0, "incomplete"),
        ("over", 0.01, "overpaid"),
        ("settled", 0.0, "settled"),
        ("under", -0.01, "underpaid"),
        ("unpaid", None, "no_payment"),
    ]


def test_order_is_late_only_if_purchased_before_previous_batch_arrived(spark, tmp_path):
    first_batch = ("batch_1", datetime(2023, 1, 31, 12))
    second_batch = (LIVE_BATCH_ID, datetime(2023, 2, 2))
    order_versions = [
        ("a", "2023-01-01", *first_batch),
        ("a", "2022-01-01", *second_batch),
        ("b", "2023-01-31 11:59:59", *second_batch),
    ]
    order_versions += [
        ("c", "2023-01-31 12:00:00", *second_batch),
        ("d", "2023-02-03", *second_batch),
        ("e", "soon", *second_batch),
    ]
    data_dir = write_exports(
        tmp_path,
        orders=table(
            "order_id order_purchase_timestamp batch_id arrived_at", *order_versions
        ),
    )
    assert collect_sorted_rows(late_arrival_report(spark, data_dir)) == [
        ("batch_1", date(2023, 1, 1), 1, 30.0, 30, 0),
        (LIVE_BATCH_ID, None, 1, None, None, 0),
        (LIVE_BATCH_ID, date(2023, 1, 1), 2, 2.0, 2, 1),
        (LIVE_BATCH_ID, date(2023, 2, 1), 1, -1.0, -1, 0),
    ]


def test_tied_customers_get_same_rfm_score(spark, tmp_path):
    purchases = [
        ("a", 1, "5"),
        ("b", 1, "5"),
        ("c", 1, "7"),
        ("d", 8, "x"),
        ("e", 9, "3"),
        ("e", 2, "4"),
        (None, 9, "1"),
    ]
    line_items = [
        (customer, f"2023-01-0{day}", price, "0") for customer, day, price in purchases
    ]
    data_dir = write_exports(
        tmp_path,
        **build_single_item_orders(
            "customer_id order_purchase_timestamp price freight_value", *line_items
        ),
    )
    assert collect_sorted_rows(customer_rfm_scores(spark, data_dir)) == [
        ("a", 8, 1, 5.0, 1, 1, 2),
        ("b", 8, 1, 5.0, 1, 1, 2),
        ("c", 8, 1, 7.0, 1, 1, 4),
        ("d", 1, 1, 0.0, 4, 1, 1),
        ("e", 0, 2, 7.0, 5, 5, 4),
    ]


def test_abc_class_ends_when_preceding_cumulative_share_reaches_threshold(
    spark, tmp_path
):
    line_items = [
        ("a", "80"),
        ("b", "15"),
        ("d", "2.5"),
        ("c", "2.5"),
        ("free", "0"),
        ("refund", "-9"),
        (None, "50"),
    ]
    assert collect_sorted_rows(
        product_abc_classes(
            spark,
            write_exports(
                tmp_path, **build_single_item_orders("product_id price", *line_items)
            ),
        )
    ) == [
        ("a", 80.0, 1, 0.8, "A"),
        ("b", 15.0, 2, 0.95, "B"),
        ("c", 2.5, 3, 0.975, "C"),
        ("d", 2.5, 4, 1.0, "C"),
    ]


def test_scorecard_window_includes_exactly_89_preceding_days(spark, tmp_path):
    line_items = [
        ("s", "2023-01-01 00:00:00", "1"),
        ("s", "2023-03-31 23:59:59", "10"),
        ("s", "2023-04-01", "100"),
    ]
    reviews = table(
        "review_id order_id review_score",
        ("x", "0", "1"),
        ("y", "0", "2"),
        ("z", "1", "5"),
    )
    sales = build_single_item_orders(
        "seller_id order_purchase_timestamp price", *line_items
    )
    data_dir = write_exports(tmp_path, order_reviews=reviews, **sales)
    assert [
        row[2:]
        for row in collect_sorted_rows(seller_rolling_scorecard(spark, data_dir))
    ] == [
        (1, 1.0, None, 1.5),
        (2, 11.0, None, 3.25),
        (2, 110.0, None, 5.0),
    ]


def test_settlement_allocates_cents_by_largest_remainder_then_seller_order(
    spark, tmp_path
):
    items = [("uneven", 1, "a", "1"), ("uneven", 2, "b", "2"), ("uneven", 3, "c", "-5")]
    items += [
        ("refund", 1, None, "0"),
        ("refund", 2, "y", "x"),
        ("refund", 3, "z", "-1"),
    ]
    payments = [("uneven", "9"), ("uneven", "1"), ("refund", "-2"), ("bare", "7")]
    data_dir = write_exports(
        tmp_path,
        orders=table("order_id", ["uneven"], ["refund"], ["bare"]),
        order_items=table("order_id order_item_id seller_id price", *items),
        order_payments=table("order_id payment_value", *payments),
    )
    actual = collect_sorted_rows(
        seller_monthly_settlement(spark, data_dir), "seller_id", "received"
    )
    assert actual == [
        (None, -0.66),
        ("a", 0.33),
        ("b", 0.67),
        ("c", 0),
        ("y", -0.67),
        ("z", -0.67),
    ]
    assert collect_sorted_rows(
        spark.table("quarantine.unassigned_payments"), "order_id"
    ) == [("bare",)]
