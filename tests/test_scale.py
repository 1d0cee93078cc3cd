"""Tests for the query plan properties that determine scalability on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    assert_results_equal,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    run_reference_query,
)
from tillhouse.learning.recommendations import recommend
from tillhouse.operators import graph
from tillhouse.operators.joins import BROADCAST_BYTES, skew_aware_join
from tillhouse.operators.overlap import find_overlapping_sets
from tillhouse.plans.gold import SELLER_PERFORMANCE, fact_order_items
from tillhouse.plans.sales import scored_lines
from tillhouse.plans.silver import open_silver
from tillhouse.reports.customers import customer_cohort_retention
from tillhouse.reports.sales import daily_sales_kpis, sales_star_table
from tillhouse.session import new_scratch_dir, get_checkpoint_dir, temporary_copy
from tillhouse.sources import tables
from tillhouse.streaming.alerts import match_payments

# Simulate cluster-scale data with a few kilobytes: disable broadcasts and lower the skew thresholds.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}

# Same as above, but allow broadcasts that the code explicitly requests.
EXPLICIT_BROADCAST_CONF = LARGE_TABLE_CONF | {
    "spark.sql.autoBroadcastJoinThreshold": "1"
}


def test_rows_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(open_silver(spark, odd_dir).read("order_items"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .*1, Partial", plan)


def test_skew_aware_join_splits_hot_key_when_plain_join_does_not(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(60_000).groupBy((col("id") % 50_000).alias("key")).count()
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" not in get_executed_plan(df.join(lookup_df, "key", "left"))
        assert "skew=true" in get_executed_plan(skew_aware_join(df, lookup_df, "key"))


def test_aggregation_after_join_adds_shuffle_only_for_skewed_keys(spark):
    lookup_df = spark.range(60_000).groupBy((col("id") % 50_000).alias("key")).count()

    def get_plan(key_expr):
        df = spark.range(0, 60_000, numPartitions=8).selectExpr(
            f"{key_expr} AS key", "id"
        )
        return get_executed_plan(
            skew_aware_join(df, lookup_df, "key", "inner")
            .groupBy("key")
            .sum("id", "count")
        )

    with settings(spark, LARGE_TABLE_CONF):
        uniform_plan = get_plan("id div 3")
        skewed_plan = get_plan("if(id % 3 = 0, 0, id)")
    assert (
        "skew=true" in skewed_plan
        and skewed_plan.count("Exchange") == uniform_plan.count("Exchange") + 1
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_changed_keys_are_broadcast_only_below_size_threshold(
    monkeypatch, spark, lake, is_large
):
    if is_large:
        monkeypatch.setattr(tables, "KEY_OVERHEAD_BYTES", BROADCAST_BYTES)
    table = lake.silver.table("things")
    table.replace(spark.range(3).withColumn("name", lit("old")))
    table.apply(
        spark.range(1).withColumns({"name": lit("new"), "_change": lit("update")}),
        ["id"],
    )
    with settings(spark, LARGE_TABLE_CONF):
        table.register()
        assert "Broadcast" not in get_executed_plan(table.read()) + get_executed_plan(
            spark.table(table.name)
        )
    with settings(spark, EXPLICIT_BROADCAST_CONF):
        table.register()
        for df in (table.read(), spark.table(table.name)):
            assert ("Broadcast" in get_executed_plan(df)) != is_large
            assert collect_sorted_rows(df) == [(0, "new"), (1, "old"), (2, "old")]


def test_payment_matches_for_hot_key_are_spread_across_partitions(spark):
    records_df = spark.range(1500).selectExpr(
        "if(id < 1400, 'hot', string(id))", "'batch_1'", "id", "timestamp'2023'"
    )
    orders_df = records_df.toDF("order_id", "order_batch", "order_line", "ordered_at")
    with_amount_df = records_df.selectExpr("*", "'1.50'")
    payments_df = with_amount_df.toDF(
        "order_id", "payment_batch", "payment_line", "paid_at", "payment_value"
    )
    partition_sizes = [
        size
        for _, size in match_payments(orders_df, payments_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 1400**2 + 100
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_recommendations_scale_linearly_for_two_large_baskets(spark):
    """Enumerating all pairs of the 50,000 products in the two baskets would produce over a billion rules."""
    baskets_df = spark.range(50_000).selectExpr(
        "explode(array('a', 'b')) AS order_id", "lpad(id, 5, '0') AS product_id"
    )
    lines_df = baskets_df.union(spark.sql("SELECT 'c', '49999'")).withColumn(
        "customer_id", col("order_id")
    )
    assert collect_sorted_rows(recommend(lines_df), "customer_id", "position") == [
        ("c", position) for position in range(1, 11)
    ]


def test_pagerank_is_unchanged_when_scores_exceed_broadcast_threshold(
    monkeypatch, spark
):
    edges_df = spark.range(1, 30).selectExpr(
        "id AS a", "id div 4 AS b", "id % 3 + 1 AS weight"
    )
    expected = [
        pytest.approx(row)
        for row in collect_sorted_rows(
            graph.pagerank(edges_df, iterations=3, damping=0.85)
        )
    ]
    monkeypatch.setattr(graph, "NODE_BYTES", BROADCAST_BYTES)
    with settings(spark, EXPLICIT_BROADCAST_CONF):
        scores_df = graph.pagerank(edges_df, iterations=3, damping=0.85)
        assert (
            "Broadcast" not in get_executed_plan(scores_df)
            and collect_sorted_rows(scores_df) == expected
        )


def test_fact_table_uses_skew_join_when_one_order_has_a_third_of_items(spark, odd_dir):
    with settings(spark, LARGE_TABLE_CONF):
        fact_df = fact_order_items(open_silver(spark, odd_dir))
        assert "skew=true" in get_executed_plan(fact_df)
        assert_results_equal(
            fact_df, run_reference_query(odd_dir, "gold_fact_order_items")
        )


def test_report_prunes_columns_and_pushes_down_filters(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(customer_cohort_retention(spark, odd_dir))
    scanned_cols = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert scanned_cols == {
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "batch_id",
        "line_no",
    }
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_star_table_files_are_sorted_by_purchase_date(spark, sample_dir):
    for file in sales_star_table(spark, sample_dir).inputFiles():
        dates = (
            pq.ParquetFile(urlparse(file).path)
            .read()["purchase_date"]
            .drop_null()
            .to_pylist()
        )
        assert dates == sorted(dates)


def test_set_overlap_avoids_pair_explosion_for_large_basket(spark):
    """Enumerating all pairs of the 200,000 products in the large basket would produce twenty billion rows."""
    products_df = spark.range(200_000).toDF("set")
    members_df = products_df.selectExpr(
        "set", "explode(array(-1, set div 2)) AS element"
    )
    assert find_overlapping_sets(members_df, lambda _: lit(2)).count() == 100_000


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    results = []
    for num_partitions in ("1", "13"):
        with settings(
            spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": num_partitions}
        ):
            results.append(
                collect_sorted_rows(
                    SELLER_PERFORMANCE.of(scored_lines(open_silver(spark, odd_dir)))
                )
            )
    assert results[0] == results[1]


def test_dates_use_utc_regardless_of_session_time_zone(spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_results_equal(
            daily_sales_kpis(spark, odd_dir),
            run_reference_query(odd_dir, "daily_sales_kpis"),
        )


def test_scratch_dir_uses_checkpoint_dir_and_requires_it_on_cluster():
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert new_scratch_dir(make_cluster_session("hdfs:///shared/"), "step").startswith(
        "hdfs:///shared/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_cluster_session(None), "step")


def test_temporary_copy_cleans_up_only_its_own_files_on_error(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    (checkpoint_dir / "not ours").mkdir(exist_ok=True)
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(OSError), temporary_copy(spark.range(5)) as copy_df:
        assert copy_df.count() == 5 and set(checkpoint_dir.iterdir()) > paths_before
        raise OSError("storage is away")
    assert set(checkpoint_dir.iterdir()) == paths_before
