"""Tests for shuffle volume and storage size when building the layers. All ids and records are synthetic."""

from datetime import date

import pytest

from tests.bulk import (
    ID_BYTES,
    LINE_COUNT,
    assert_gold_consistent_with_bronze,
    generate_bulk_dataset,
    populate_layers,
)
from tests.support import collect_sorted_rows, settings, measure_shuffle_bytes
from tillhouse import Lake
from tillhouse.operators import key_filter
from tillhouse.operators.ids import pack_ids, unpack_ids
from tillhouse.operators.versions import latest, latest_in_place
from tillhouse.plans import gold
from tillhouse.plans.erasure import erase_inactive_customers


def write_fact_lines(lake, seller, order):
    """Write a fact table with ids hashed from `seller` and `order`, which are SQL expressions over the row index."""
    id_exprs = (
        f"md5(string({seller})) AS seller_id",
        f"md5(string({order})) AS order_id",
    )
    measure_exprs = (
        "id / 100 AS price",
        "id % 16 / 3 AS review_score",
        "1 AS on_time_flag",
        "int(id % 9) AS delivery_days",
    )
    return lake.gold.table(gold.FACT_TABLE).store(
        lake.spark.range(LINE_COUNT, numPartitions=4).selectExpr(
            *id_exprs, *measure_exprs
        )
    )


def test_stored_ids_are_compressed(spark, lake):
    write = lake.silver.table("things").write(
        spark.range(LINE_COUNT, numPartitions=1).selectExpr("md5(string(id)) AS id")
    )
    assert write.bytes < 0.7 * ID_BYTES


def test_packing_round_trips_edge_case_ids_without_collisions(spark):
    ids = [
        None,
        "",
        "0",
        "00",
        "ab",
        "AB",
        " ab",
        "ab\n",
        "abc\n",
        "6162",
        "\x00ab",
        "\x01",
        "são",
        "0f" * 16,
    ]
    df = spark.createDataFrame(
        [(order_id, b"\x00\xab") for order_id in ids],
        "order_id string, seller_id binary",
    )
    assert pack_ids(df).distinct().count() == len(ids)
    unpacked_df = unpack_ids(pack_ids(df))
    assert unpacked_df.schema == df.schema and collect_sorted_rows(
        unpacked_df
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("word_bits", "broadcast_bytes"), [(20, "1"), (3, "1"), (20, "-1")]
)
def test_latest_rows_match_with_saturated_or_disabled_key_filter(
    monkeypatch, spark, word_bits, broadcast_bytes
):
    monkeypatch.setattr(key_filter, "WORD_BITS", word_bits)
    df = spark.range(1000).selectExpr(
        "nullif(id % 800, 7) AS key", "'batch_1' AS batch_id", "id AS line_no"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert collect_sorted_rows(latest_in_place(df, ["key"])) == collect_sorted_rows(
            latest(df, ["key"])
        )


def test_seller_order_counts_do_not_shuffle_every_order_id(spark, lake):
    write_fact_lines(lake, seller="id % 50", order="id")
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: gold.rebuild_summary(lake, "seller_performance")
        )
        < ID_BYTES / 2
    )
    assert (
        collect_sorted_rows(lake.gold.read("seller_performance"), "total_orders")
        == [(LINE_COUNT // 50,)] * 50
    )


@pytest.mark.parametrize(
    ("word_bits", "broadcast_bytes"), [(20, "1"), (3, "1"), (20, "-1")]
)
def test_seller_order_counts_are_exact_with_saturated_or_disabled_key_filter(
    monkeypatch, lake, word_bits, broadcast_bytes
):
    monkeypatch.setattr(key_filter, "WORD_BITS", word_bits)
    fact_df = write_fact_lines(
        lake,
        seller="nullif(id % 7, 0)",
        order="if(id % 7 = 1 OR id < 50, NULL, hash(id) % 3000)",
    )
    with settings(
        lake.spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        gold.rebuild_summary(lake, "seller_performance")
    actual_df = lake.gold.table("seller_performance").read(hidden=True)
    expected_df = gold.SELLER_PERFORMANCE.of(fact_df)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


def test_erasing_one_customer_does_not_shuffle_unaffected_order_lines(
    spark, lake, tmp_path
):
    populate_layers(lake, tmp_path / "exports", generate_bulk_dataset())
    target_lake = Lake(spark, str(tmp_path / "successor"))

    def erase():
        erase_inactive_customers(lake, target_lake, date(2023, 1, 1)).raise_on_failure()

    assert 0 < measure_shuffle_bytes(spark, erase) < ID_BYTES
    assert (
        target_lake.gold.read("fact_order_items").filter("customer_id IS NULL").count()
        == 20
    )
    assert_gold_consistent_with_bronze(target_lake)
