import pytest

from tests.bulk import ID_BYTES, generate_bulk_dataset
from tests.support import (
    SimulatedCrash,
    assert_results_equal,
    crash_when,
    collect_records,
    collect_sorted_rows,
    measure_shuffle_bytes,
    run_reference_query,
    write_exports,
)
from tillhouse import Exports, Lake, rebuild_gold, rebuild_silver, refresh_gold
from tillhouse.deliveries import BATCHES, LIVE_BATCH_ID
from tillhouse.jobs.gold import (
    gold_customer_metrics,
    gold_fact_order_items,
    gold_incremental_refresh,
    gold_seller_performance,
)
from tillhouse.plans.gold import FACT_SOURCES, PRODUCT_PERFORMANCE, SELLER_PERFORMANCE
from tillhouse.plans.incremental import (
    LINE_SOURCES,
    OrderFilteredSource,
    refresh_summary,
)
from tillhouse.plans.merge import merge_batch
from tillhouse.session import run_in_parallel
from tillhouse.sources.lake import BatchFilteredSource


def order(order_id, delivered=None, **more):
    times = {
        "order_purchase_timestamp": "2023-01-01 23:59:00",
        "order_estimated_delivery_date": "2023-01-05",
    }
    return {
        "order_id": order_id,
        "customer_id": "c",
        "order_delivered_customer_date": delivered,
        **times,
        **more,
    }


def item(order_id, number=1, **more):
    amounts = {"price": "10", "freight_value": "1"}
    return {
        "order_id": order_id,
        "order_item_id": number,
        "seller_id": "s",
        **amounts,
        **more,
    }


def test_fact_table_matches_hand_computed_values(spark, tmp_path):
    data_dir = write_exports(
        tmp_path,
        orders=[
            order("late", "2023-01-05 00:00:01"),
            order("just", "2023-01-05"),
            order("open"),
            order(None),
        ],
        order_items=[
            item("late"),
            item("late", 2, price="n/a"),
            *map(item, ["just", "open", "orphan", None]),
        ],
        order_payments=[
            {
                "order_id": "late",
                "payment_type": "voucher",
                "payment_installments": "1",
                "payment_value": "0.1",
            },
            {
                "order_id": "late",
                "payment_type": "not_defined",
                "payment_installments": "2",
                "payment_value": "0.2",
            },
        ],
        order_reviews=[
            {"review_id": score, "order_id": "just", "review_score": score}
            for score in ("4", "5", "5x")
        ],
    )
    fact_df = gold_fact_order_items(spark, data_dir)
    assert collect_sorted_rows(
        fact_df,
        "order_id",
        "total_amount",
        "review_score",
        "delivery_days",
        "delay_flag",
        "on_time_flag",
    ) == [
        ("just", 11.0, 4.5, 4, 0, 1),
        ("late", None, 0.0, 4, 1, 0),
        ("late", 11.0, 0.0, 4, 1, 0),
        ("open", 11.0, 0.0, None, 0, 0),
    ]
    payments = collect_sorted_rows(
        fact_df, "payment_value", "payment_type", "avg_installments"
    )
    assert payments == [(None, None, None)] * 2 + [(0.3, "voucher", 1.5)] * 2


def test_averages_round_half_up(spark, tmp_path):
    """Scores of 13/3 on three lines and 4 on one average 4.25; amounts of 1.00 and 1.01 average 1.005."""
    prices = [("a", "1.00"), ("a", "1.01"), ("a", None), ("b", None)]
    scores = [("a", "4"), ("a", "4"), ("a", "5"), ("b", "4")]
    data_dir = write_exports(
        tmp_path,
        orders=[order("a"), order("b")],
        order_items=[
            item(order_id, i, price=price, freight_value="0")
            for i, (order_id, price) in enumerate(prices)
        ],
        order_reviews=[
            {"review_id": str(i), "order_id": order_id, "review_score": score}
            for i, (order_id, score) in enumerate(scores)
        ],
    )
    assert collect_sorted_rows(
        gold_customer_metrics(spark, data_dir), "avg_order_value", "avg_review_score"
    ) == [(1.01, 4.3)]


@pytest.mark.parametrize(
    "other_score, job, mean",
    [("3", gold_customer_metrics, 3.8), (None, gold_seller_performance, 3.63)],
)
def test_averages_round_half_up_regardless_of_review_count(
    spark, tmp_path, other_score, job, mean
):
    """23 lines score 87/23 each. Adding a line that scores 3 gives an average of 3.75; an unscored line gives 3.625."""
    scores = [("a", "4")] * 18 + [("a", "3")] * 5 + [("b", other_score)]
    data_dir = write_exports(
        tmp_path,
        orders=[order("a"), order("b")],
        order_items=[item("b"), *(item("a", i) for i in range(23))],
        order_reviews=[
            {"review_id": str(i), "order_id": order_id, "review_score": score}
            for i, (order_id, score) in enumerate(scores)
        ],
    )
    assert collect_sorted_rows(job(spark, data_dir), "avg_review_score") == [(mean,)]


def test_summaries_are_not_built_when_fact_table_fails(lake):
    report = rebuild_gold(lake)
    assert not report.succeeded and list(report.by_table) == ["fact_order_items"]


def test_incremental_refresh_handles_reassigned_items_and_reviews_and_late_arriving_orders(
    spark, tmp_path
):
    sellers = {
        "a": "left",
        "b": "loses_review",
        "c": "gains_review",
        "d": "waiting",
        "e": "untouched",
    }
    review = {"review_id": "r", "review_score": "5"}
    data_dir = write_exports(
        tmp_path,
        orders=[
            *map(order, "abce"),
            order("d", batch_id=LIVE_BATCH_ID),
            order("e", batch_id=LIVE_BATCH_ID),
        ],
        order_items=[
            *(item(order_id, seller_id=seller) for order_id, seller in sellers.items()),
            item("a", seller_id=None, batch_id=LIVE_BATCH_ID),
        ],
        order_reviews=[
            review | {"order_id": "b"},
            review | {"order_id": "c", "batch_id": LIVE_BATCH_ID},
        ],
    )
    changes_df = gold_incremental_refresh(spark, data_dir)
    assert collect_sorted_rows(
        changes_df, "seller_id", "change", "revenue_before", "avg_review_score"
    ) == [
        (None, "added", None, 0.0),
        ("gains_review", "changed", 10.0, 5.0),
        ("left", "removed", 10.0, None),
        ("loses_review", "changed", 10.0, 0.0),
        ("waiting", "added", None, 0.0),
    ]


def test_refresh_after_full_build_matches_rebuild_and_writes_only_changes(
    spark, lake, odd_dir
):
    bronze = Exports(spark, odd_dir)
    rebuild_silver(lake, BatchFilteredSource(bronze, BATCHES), FACT_SOURCES)
    assert rebuild_gold(lake).succeeded
    for name in LINE_SOURCES:
        merge_batch(
            lake, name, BatchFilteredSource(bronze, (LIVE_BATCH_ID,)).read(name)
        )

    for summary in (SELLER_PERFORMANCE, PRODUCT_PERFORMANCE):
        result = refresh_summary(lake, summary)
        table = lake.gold.table(summary.name)
        assert_results_equal(
            spark.table(table.name),
            run_reference_query(odd_dir, f"gold_{summary.name}"),
        )
        assert result.rows == len(collect_records(table.read()))
        assert table.snapshot().writes == table.snapshot(1).writes
        assert refresh_summary(lake, summary).status == "skipped"

    rebuild_silver(lake, bronze, ["orders"])
    refresh_summary(lake, SELLER_PERFORMANCE)
    assert_results_equal(
        lake.gold.read("seller_performance"),
        run_reference_query(odd_dir, "gold_seller_performance"),
    )


def test_gold_refreshes_incrementally_and_rebuilds_only_stale_summary(
    spark, lake, odd_dir
):
    bronze = Exports(spark, odd_dir)

    def merge_into_silver(batch_id):
        batch_source = BatchFilteredSource(bronze, (batch_id,))
        run_in_parallel(
            spark,
            lambda name: merge_batch(lake, name, batch_source.read(name)),
            FACT_SOURCES,
        )

    rebuild_silver(lake, BatchFilteredSource(bronze, BATCHES[:3]), FACT_SOURCES)
    assert refresh_gold(lake).succeeded
    merge_into_silver("batch_4")
    with pytest.raises(SimulatedCrash):
        refresh_gold(
            Lake(
                spark,
                lake.root,
                gate=crash_when(lambda table, _: table == "gold.product_performance"),
            )
        )
    for batch_id in (LIVE_BATCH_ID, "batch_4"):
        merge_into_silver(batch_id)
        assert refresh_gold(lake).succeeded

    tables = lake.gold.tables()
    rebuilt = [
        table.name
        for table in tables
        if table.snapshot().writes != table.snapshot(1).writes
    ]
    assert rebuilt == ["gold.product_performance"]
    incremental_results = {
        table: (spark.table(table.name).toArrow(), table.snapshot().rows)
        for table in tables
    }
    assert rebuild_gold(lake).succeeded
    for table, (rows, row_count) in incremental_results.items():
        assert_results_equal(rows, table.read())
        assert row_count == rows.num_rows


def test_filtering_to_changed_orders_does_not_shuffle_unrelated_items(spark, tmp_path):
    dataset = generate_bulk_dataset()
    changed_orders_df = spark.createDataFrame(
        [(dataset["orders"][3]["order_id"],), (None,)], "order_id string"
    )
    source = OrderFilteredSource(
        Exports(spark, write_exports(tmp_path, **dataset)), changed_orders_df
    )

    def read_filtered_items():
        assert collect_sorted_rows(source.read("order_items"), "order_item_id") == [
            (i,) for i in range(20)
        ]

    assert 0 < measure_shuffle_bytes(spark, read_filtered_items) < ID_BYTES / 20
