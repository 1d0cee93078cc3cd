"""Check that streaming matches batch results regardless of micro-batch boundaries, row order, restarts and crashes."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.market import generate_edge_case_dataset
from tests.support import (
    build_arrow_table,
    assert_results_equal,
    get_executed_plan,
    collect_sorted_rows,
    run_reference_query,
)
from tillhouse import Exports, Lake
from tillhouse.deliveries import BATCHES, LIVE_BATCH_ID
from tillhouse.marketplace import TABLES
from tillhouse.plans.gold import PRODUCT_PERFORMANCE, SELLER_PERFORMANCE
from tillhouse.plans.incremental import LINE_SOURCES
from tillhouse.plans.merge import merge_batch
from tillhouse.plans.silver import open_silver
from tillhouse.session import run_in_parallel
from tillhouse.sources.lake import BatchFilteredSource
from tillhouse.sources.tables import Table
from tillhouse.streaming import alerts, ingest, runner, sales

DATASET = generate_edge_case_dataset()
MICRO_BATCH_COUNT = 3


@pytest.fixture
def run_in_waves(spark, lake, tmp_path):
    """Feed shuffled rows to a job in three micro-batches, restarting it for each and once more with no new data.

    The second micro-batch crashes just before publishing `failing_table`, and the third has its checkpoint
    commit file deleted after it completes, so Spark replays both.
    """

    def inject_failure(table_name, _):
        if table_name == run.unlucky_table:
            raise OSError("storage is away")

    def run(tables, start_query, failing_table):
        run.unlucky_table, source = failing_table, Exports(
            spark, str(tmp_path / "inbox")
        )
        shuffled = {
            name: random.Random(name).sample(rows, len(rows))
            for name, rows in tables.items()
        }

        def restart(pre_publish_hook=None):
            start_query(
                Lake(spark, lake.root, gate=pre_publish_hook),
                *map(source.stream, tables),
            ).awaitTermination()

        for batch_index in range(MICRO_BATCH_COUNT):
            for name, rows in shuffled.items():
                folder = tmp_path / "inbox" / f"raw_{name}.parquet"
                folder.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    build_arrow_table(name, rows[batch_index::MICRO_BATCH_COUNT]),
                    folder / f"wave-{batch_index}.parquet",
                )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="storage is away"):
                    restart(inject_failure)
            restart()
        for commit_file in (tmp_path / "lake/checkpoints").glob(
            f"*/commits/*{MICRO_BATCH_COUNT - 1}*"
        ):
            commit_file.unlink()
        restart()
        restart()

    return run


def select_tables(*names):
    return {name: DATASET[name] for name in names}


def live(name):
    return {name: [row for row in DATASET[name] if row["batch_id"] == LIVE_BATCH_ID]}


def test_live_ingest_writes_each_row_exactly_once(spark, run_in_waves):
    reviews = live("order_reviews")
    run_in_waves(
        reviews,
        lambda lake, stream_df: ingest.start_live_ingest(
            lake, "order_reviews", stream_df
        ),
        "bronze.order_reviews",
    )
    expected = build_arrow_table("order_reviews", reviews["order_reviews"])
    bronze_df = spark.table("bronze.order_reviews")
    assert collect_sorted_rows(
        bronze_df, *expected.column_names
    ) == collect_sorted_rows(expected)
    assert bronze_df.filter(
        "ingestion_timestamp IS NULL OR source_file <> 'order_reviews_dataset.csv'"
    ).isEmpty()


@pytest.mark.parametrize(
    "job, most_reads",
    [
        (ingest.stream_cdc_orders, {}),
        (
            sales.stream_category_sales,
            {"silver.counted_items": 1, "gold.category_sales": 1},
        ),
        (
            alerts.stream_order_payment_match,
            {"silver.created_orders": 1, "silver.payment_arrivals": 1},
        ),
        (alerts.stream_overdue_orders, {"silver.open_orders": 2}),
        (
            sales.stream_gold_product_performance,
            {
                "silver.orders": 1,
                "silver.order_items": 1,
                "silver.order_reviews": 2,
                "gold.product_performance": 1,
            },
        ),
    ],
)
def test_subsequent_micro_batch_limits_table_reads(
    monkeypatch, spark, lake, tmp_path, job, most_reads
):
    data_dir = tmp_path / "exports"
    reads = []
    original_read = Table.read

    def record_read(table, *args, **kwargs):
        reads.append(table.name)
        return original_read(table, *args, **kwargs)

    monkeypatch.setattr(Table, "read", record_read)
    for batch_index in (0, 1):
        for name in TABLES:
            (data_dir / f"raw_{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                build_arrow_table(name, DATASET[name][batch_index::2]),
                data_dir / f"raw_{name}.parquet/{batch_index}.parquet",
            )
        reads.clear()
        job(spark, str(data_dir), lake.root)
    assert (
        Counter(name for name in reads[:-1] if not name.startswith("streams."))
        == most_reads
    )


def test_stream_probes_target_table_again_after_external_write(spark, lake, tmp_path):
    def build_orders(*versions):
        rows = [
            {"order_id": order_id, "line_no": line_no, "batch_id": LIVE_BATCH_ID}
            for order_id, line_no in versions
        ]
        return build_arrow_table("orders", rows)

    (tmp_path / "raw_orders.parquet").mkdir()
    pq.write_table(build_orders(("a", 1)), tmp_path / "raw_orders.parquet/1.parquet")
    ingest.stream_cdc_orders(spark, str(tmp_path), lake.root)
    merge_batch(lake, "orders", spark.createDataFrame(build_orders(("a", 5), ("b", 2))))
    pq.write_table(
        build_orders(("a", 3), ("b", 4)), tmp_path / "raw_orders.parquet/2.parquet"
    )
    ingest.stream_cdc_orders(spark, str(tmp_path), lake.root)
    assert collect_sorted_rows(lake.silver.read("orders"), "order_id", "line_no") == [
        ("a", 5),
        ("b", 4),
    ]


def test_live_merge_quarantines_rows_with_null_keys(spark, lake, odd_dir, run_in_waves):
    batch_orders_df = BatchFilteredSource(Exports(spark, odd_dir), BATCHES).read(
        "orders"
    )
    merge_batch(lake, "orders", batch_orders_df.filter("order_id IS NOT NULL"))
    run_in_waves(
        live("orders"),
        lambda lake, stream_df: ingest.start_live_merge(lake, "orders", stream_df),
        "silver.orders",
    )
    expected = run_reference_query(odd_dir, "stream_cdc_orders")
    assert_results_equal(
        spark.table("silver.orders").select(*expected.column_names), expected
    )
    null_key_lines = sorted(
        (row["line_no"],) for row in live("orders")["orders"] if row["order_id"] is None
    )
    assert (
        null_key_lines
        and collect_sorted_rows(spark.table("quarantine.keyless_orders"), "line_no")
        == null_key_lines
    )


def test_distinct_payments(spark, odd_dir, run_in_waves):
    run_in_waves(
        select_tables("order_payments"),
        ingest.start_distinct_payments,
        "silver.distinct_payments",
    )
    assert_results_equal(
        spark.table("silver.distinct_payments"),
        run_reference_query(odd_dir, "stream_drop_redeliveries"),
    )


def test_hourly_orders(spark, odd_dir, run_in_waves):
    run_in_waves(
        select_tables("orders"), sales.start_hourly_orders, "gold.hourly_orders"
    )
    assert_results_equal(
        spark.table("gold.hourly_orders"),
        run_reference_query(odd_dir, "stream_hourly_orders"),
    )


def test_category_sales(spark, odd_dir, run_in_waves):
    dimensions = open_silver(spark, odd_dir)
    run_in_waves(
        select_tables("order_items"),
        lambda *args: sales.start_category_sales(*args, dimensions),
        "gold.category_sales",
    )
    assert_results_equal(
        spark.table("gold.category_sales"),
        run_reference_query(odd_dir, "stream_category_sales"),
    )


def test_gold_summaries(spark, odd_dir, run_in_waves):
    def start_query(lake, *streams):
        summaries = [PRODUCT_PERFORMANCE, SELLER_PERFORMANCE]
        return sales.start_gold_summaries(
            lake, dict(zip(LINE_SOURCES, streams)), summaries
        )

    run_in_waves(select_tables(*LINE_SOURCES), start_query, "gold.product_performance")
    for name in ("product_performance", "seller_performance"):
        assert_results_equal(
            spark.table(f"gold.{name}"), run_reference_query(odd_dir, f"gold_{name}")
        )


def test_overdue_orders(spark, odd_dir, run_in_waves):
    run_in_waves(
        select_tables("orders"), alerts.start_overdue_orders, "gold.overdue_orders"
    )
    assert_results_equal(
        spark.table("gold.overdue_orders"),
        run_reference_query(odd_dir, "stream_overdue_orders"),
    )


def test_payment_matching(spark, odd_dir, run_in_waves):
    run_in_waves(
        select_tables("orders", "order_payments"),
        alerts.start_payment_matching,
        "silver.payment_arrivals",
    )
    assert_results_equal(
        spark.table("gold.order_payment_matches"),
        run_reference_query(odd_dir, "stream_order_payment_match"),
    )


def test_streams_run_concurrently_in_one_lake(spark, lake, odd_dir):
    jobs = [
        ingest.stream_drop_redeliveries,
        alerts.stream_overdue_orders,
        alerts.stream_order_payment_match,
        sales.stream_hourly_orders,
        sales.stream_category_sales,
        sales.stream_gold_product_performance,
    ]
    for job, result in zip(
        jobs, run_in_parallel(spark, lambda job: job(spark, odd_dir, lake.root), jobs)
    ):
        assert_results_equal(result, run_reference_query(odd_dir, job.__name__))


def test_joins_on_stateful_micro_batches_use_adaptive_query_execution(
    spark, lake, odd_dir
):
    plans = []

    def capture_join_plan(batch):
        with runner.separate(lake, batch.rows) as batch_dfs:
            plans.append(
                get_executed_plan(
                    batch_dfs["orders"].join(batch_dfs["orders"], "order_id")
                )
            )

    order_ids_df = Exports(spark, odd_dir).stream("orders").select("order_id")
    stream_df = runner.deduplicate_stream(
        runner.union_streams({"orders": order_ids_df})
    )
    runner.start(
        lake, "joining", stream_df, capture_join_plan, interval=None
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
