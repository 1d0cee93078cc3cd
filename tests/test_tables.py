"""Tests for table versioning, catalog views, keyed changes and compaction."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit, upper

from tests.support import (
    SimulatedCrash,
    assert_results_equal,
    crash_when,
    get_executed_plan,
    collect_sorted_rows,
)
from tillhouse import Lake
from tillhouse.plans import upkeep
from tillhouse.sources.tables import MissingTableError


@pytest.fixture
def table(lake):
    return lake.silver.table("things")


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id int, name string")


@pytest.fixture
def changes(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id int, name string, _change string"
    )


def assert_table_rows(table, *expected_rows):
    """Assert that direct and catalog reads return `expected_rows` and that the snapshot row count matches."""
    assert collect_sorted_rows(table.read()) == list(expected_rows)
    assert_results_equal(table.spark.table(table.name), table.read())
    assert table.snapshot().rows == len(expected_rows) and table.is_registered()


def test_earlier_versions_stay_readable_and_catalog_shows_latest(
    spark, lake, table, things
):
    for version in range(1, 4):
        assert table.replace(things((version, "a"))) == 1
    assert_table_rows(table, (3, "a"))
    reopened = Lake(spark, lake.root).silver.table("things")
    assert [
        collect_sorted_rows(reopened.read(version)) for version in (1, 2, None)
    ] == [[(1, "a")], [(2, "a")], [(3, "a")]]
    with pytest.raises(MissingTableError):
        table.read(4)


def test_missing_table_raises_on_read_and_apply(table, changes):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()
    with pytest.raises(MissingTableError):
        table.apply(changes((1, "a", "insert")), ["id"])


def test_table_can_be_overwritten_from_its_own_data(table, things):
    table.replace(table.store(things((1, "a"))).withColumn("name", upper("name")))
    assert_table_rows(table, (1, "A"))


def test_failed_write_leaves_table_unchanged(table, things):
    table.replace(things((1, "a")), marks={"progress": 1})
    with pytest.raises(PySparkException):
        table.append(
            things((2, "b"), (0, "c")).withColumn("id", expr("int(1 / id)")),
            marks={"progress": 2},
        )
    assert_table_rows(table, (1, "a"))
    assert table.mark("progress") == 1


def test_uncommitted_files_are_not_visible(spark, lake, table, things):
    table.replace(things((1, "a")))
    with pytest.raises(SimulatedCrash):
        Lake(spark, lake.root, gate=crash_when(lambda *_: True)).silver.table(
            "things"
        ).append(things((2, "lost")))
    table.append(things((3, "c")))
    assert_table_rows(table, (1, "a"), (3, "c"))
    assert len(upkeep.find_unreferenced_folders(table)) == 1


def test_concurrent_write_with_stale_snapshot_fails(table, things):
    table.replace(things((1, "a")))
    stale_snapshot = table.snapshot()
    table.append(things((2, "b")))
    with pytest.raises(FileExistsError):
        table.publish(stale_snapshot)
    assert_table_rows(table, (1, "a"), (2, "b"))


def test_append_merges_schemas_by_name_and_rejects_type_mismatches(
    spark, table, things
):
    table.append(things((1, "a")))
    table.append(spark.createDataFrame([(0.5, 2)], "`weight.kg` double, id int"))
    table.append(things((3, "")).select("name", "id"))
    assert_table_rows(table, (1, "a", None), (2, None, 0.5), (3, "", None))
    with pytest.raises(TypeError, match="stored as int"):
        table.append(spark.createDataFrame([("4",)], "id string"))


def test_batch_filter_prunes_partitions_and_empty_batch_overwrites_its_partition(
    table, things
):
    def overwrite_batch(batch_id, *rows):
        table.append(
            things(*rows).withColumn("batch_id", lit(batch_id)),
            batch_id=batch_id,
            whole_batch=True,
        )

    overwrite_batch("batch_1", (1, "a"))
    overwrite_batch("batch_2", (2, "b"))
    for df in (table.read(), table.spark.table(table.name)):
        assert "PartitionFilters: [isnotnull(batch_id" in get_executed_plan(
            df.filter("batch_id = 'batch_2'")
        )
    overwrite_batch("batch_2")
    assert_table_rows(table, (1, "a", "batch_1"))


def test_changes_are_merged_on_read_without_rewriting_base_files(
    table, things, changes
):
    table.replace(things((None, "n"), (1, "a"), (2, "b"), (3, "c")))
    base_writes = table.snapshot().writes
    changes_df = changes(
        (None, "N", "update"),
        (1, None, "update"),
        (2, None, "delete"),
        (4, "d", "insert"),
    )
    counts = table.apply(changes_df, ["id"])
    assert counts == {"insert": 1, "update": 2, "delete": 1}
    assert_table_rows(table, (None, "N"), (1, None), (3, "c"), (4, "d"))

    table.apply(
        changes((None, "M", "insert"), (2, "again", "insert"), (4, "D", "update")),
        ["id"],
    )
    table.apply(changes(), ["id"])
    expected = [(None, "M"), (None, "N"), (1, None), (2, "again"), (3, "c"), (4, "D")]
    assert_table_rows(table, *expected)
    assert table.snapshot().writes == base_writes

    upkeep.compact(table)
    assert_table_rows(table, *expected)
    upkeep.compact_changes(table)
    assert_table_rows(table, *expected)
    assert "Join" not in get_executed_plan(table.read())
    assert collect_sorted_rows(
        table.changes_between(2, table.snapshot().number), "id"
    ) == [(None,), (2,), (4,)]


def test_change_feed_is_unavailable_across_an_overwrite(table, things):
    table.replace(things((1, "a")))
    table.replace(things((2, "b")))
    assert table.changes_between(1, 2) is None
    assert table.changes_between(2, 2).isEmpty()


def test_hidden_columns_are_returned_only_when_requested(table, things):
    table.replace(things((1, "a")).withColumn("_total", lit(5)))
    assert_table_rows(table, (1, "a"))
    assert collect_sorted_rows(table.read(hidden=True)) == [(1, "a", 5)]


def test_compaction_preserves_duplicates_and_nulls_and_is_crash_safe(
    spark, lake, table, things
):
    rows = [(None, None), (None, None), (1, "a"), (1, "a")]
    for row in rows:
        table.append(things(row).coalesce(1))
    with pytest.raises(SimulatedCrash):
        upkeep.compact(
            Lake(spark, lake.root, gate=crash_when(lambda *_: True)).silver.table(
                "things"
            )
        )
    assert_table_rows(table, *rows)

    assert upkeep.compact(table, target_file_bytes=100) == (4, 4)
    assert upkeep.compact(table) == (4, 1)
    assert (
        len(table.read().inputFiles()) == len(spark.table(table.name).inputFiles()) == 1
    )
    assert upkeep.compact(table) == (1, 1)
    assert_table_rows(table, *rows)
    assert all(
        Path(folder.removeprefix("file:")).exists()
        for folder in upkeep.find_unreferenced_folders(table)
    )


def test_changes_are_compacted_only_above_ratio_threshold(
    monkeypatch, spark, table, changes
):
    monkeypatch.setattr(upkeep, "TIDY_EVERY_VERSIONS", 1)
    table.replace(spark.range(25).selectExpr("int(id) AS id", "'a' AS name"))
    pending_counts = []
    for row_id in range(3):
        table.apply(changes((row_id, "b", "update")), ["id"])
        upkeep.compact_if_needed(table)
        pending_counts.append(len(table.snapshot().changes))
    assert pending_counts == [1, 1, 0]
    assert table.read().filter("name = 'b'").count() == 3


def test_database_prefix_isolates_lakes_in_shared_catalog(spark, tmp_path, things):
    for prefix in ("left_", "right_"):
        lake = Lake(spark, str(tmp_path / f"a lake's {prefix}"), database_prefix=prefix)
        lake.gold.table("t").replace(things((1, prefix)))
    assert [
        collect_sorted_rows(spark.table(f"{side}_gold.t")) for side in ("left", "right")
    ] == [[(1, "left_")], [(1, "right_")]]
