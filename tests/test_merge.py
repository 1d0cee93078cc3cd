import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    build_arrow_table,
    assert_results_equal,
    collect_records,
    collect_sorted_rows,
    run_reference_query,
    write_exports,
)
from tillhouse import Exports, Lake, merge_live
from tillhouse.deliveries import ALL_BATCH_IDS, LIVE_BATCH_ID
from tillhouse.jobs.merge import cdc_create_missing_target
from tillhouse.jobs.silver import read_business_view
from tillhouse.marketplace import TABLES
from tillhouse.plans.merge import merge_batch
from tillhouse.sources.lake import BatchFilteredSource

PAYMENTS = "order_payments"


def merge(lake):
    return merge_live(lake, tables=[PAYMENTS]).by_table[PAYMENTS]


def read_silver_payments(lake):
    return collect_sorted_rows(
        lake.spark.table(f"silver.{PAYMENTS}"), "order_id", "payment_type"
    )


EXPECTED_AFTER_FIRST_MERGE = [
    (None, "batch"),
    (None, "live"),
    ("a", "unknown"),
    ("a", "unknown"),
    ("b", None),
    ("c", "kept"),
    ("d", "new"),
]


def test_merges_new_export_file_with_older_modification_time(spark, lake, tmp_path):
    orders_dir, results = tmp_path / "exports/raw_orders.parquet", []
    orders_dir.mkdir(parents=True)
    for order_id, mtime in (("a", 2000), ("b", 1000)):
        pq.write_table(
            build_arrow_table(
                "orders", [{"order_id": order_id, "batch_id": LIVE_BATCH_ID}]
            ),
            orders_dir / order_id,
        )
        os.utime(orders_dir / order_id, (mtime, mtime))
        results += [
            merge_live(
                lake, Exports(spark, str(orders_dir.parent)), ["orders"]
            ).by_table["orders"]
            for _ in "12"
        ]
    assert [result.counts["live_rows"] for result in results] == [1, 0, 1, 0]
    assert collect_sorted_rows(lake.silver.read("orders"), "order_id") == [
        ("a",),
        ("b",),
    ]


def test_creates_missing_target_table_from_live_rows(spark, odd_dir):
    created_df = cdc_create_missing_target(spark, odd_dir)
    assert_results_equal(
        created_df.drop("cdc_merge_timestamp"),
        run_reference_query(odd_dir, "latest_live_payments"),
    )
    assert all(
        row["cdc_merge_timestamp"]
        for row in collect_records(spark.table(f"silver.{PAYMENTS}"))
    )


def test_reports_unmergeable_tables_without_blocking_others(spark, lake, tmp_path):
    live_rows = [{"order_id": "a", "batch_id": LIVE_BATCH_ID}]
    data_dir = write_exports(tmp_path, orders=live_rows, order_items=live_rows)
    # Simulate a corrupt export with a file that is not valid Parquet.
    (tmp_path / "raw_order_reviews.parquet").write_text("broken beyond reading")
    specs = TABLES | {"order_items": replace(TABLES["order_items"], merge_keys=())}
    results = merge_live(
        Lake(spark, lake.root, specs), Exports(spark, data_dir)
    ).by_table

    statuses = {name: result.status for name, result in results.items()}
    assert statuses == {
        "orders": "ok",
        "order_items": "skipped",
        PAYMENTS: "skipped",
        "order_reviews": "failed",
    }
    assert results["order_items"].message == "no merge keys"
    assert [table.name for table in lake.silver.tables()] == ["silver.orders"]


@settings(max_examples=3, deadline=None, database=None)
@given(st.permutations([*ALL_BATCH_IDS, "batch_2"]))
def test_merging_out_of_order_and_replayed_batches_matches_rebuild(
    spark, odd_dir, batch_ids
):
    lake = Lake(spark)
    for batch_id in batch_ids:
        merge_batch(
            lake,
            "order_items",
            BatchFilteredSource(Exports(spark, odd_dir), (batch_id,)).read(
                "order_items"
            ),
        )
    expected = run_reference_query(odd_dir, "silver_order_items")
    assert_results_equal(read_business_view(lake, "order_items"), expected)
    assert lake.silver.table("order_items").snapshot().rows == expected.num_rows
