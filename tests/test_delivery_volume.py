"""Tests for shuffle volume when merging and compacting batches. All IDs and records are synthetic."""

from tests.bulk import ID_BYTES, generate_bulk_dataset
from tests.support import collect_sorted_rows, measure_shuffle_bytes, write_exports
from tillhouse import Exports
from tillhouse.operators.joins import BROADCAST_BYTES
from tillhouse.plans.merge import merge_batch
from tillhouse.plans.silver import SilverView
from tillhouse.sources import tables
from tillhouse.sources.lake import BatchFilteredSource


def test_merge_avoids_full_shuffle_of_batch_and_target_table(
    monkeypatch, spark, lake, tmp_path
):
    monkeypatch.setattr(tables, "KEY_OVERHEAD_BYTES", BROADCAST_BYTES)
    table_name = "order_items"
    items = [*generate_bulk_dataset()[table_name], {"order_id": None}]
    updates = [item | {"price": "12", "batch_id": "batch_2"} for item in items[-3:]]
    exports = Exports(
        spark, write_exports(tmp_path / "exports", order_items=items + updates)
    )

    def merge_batches():
        for batch_id in ("batch_1", "batch_2"):
            merge_batch(
                lake,
                table_name,
                BatchFilteredSource(exports, (batch_id,)).read(table_name),
            )

    assert 0 < measure_shuffle_bytes(spark, merge_batches) < ID_BYTES / 2
    assert not lake.silver.table(table_name).snapshot().changes
    assert collect_sorted_rows(lake.silver.read(table_name)) == collect_sorted_rows(
        SilverView(exports, lake.specs).read(table_name)
    )
