"""Tests for merge shuffle volume. All IDs and records are synthetic."""

from tests.bulk import LINE_COUNT, synthetic_id
from tests.support import measure_shuffle_bytes, write_exports
from tillhouse import Exports, merge_live, rebuild_silver
from tillhouse.deliveries import BATCHES, LIVE_BATCH_ID
from tillhouse.sources.lake import BatchFilteredSource


def test_small_merge_does_not_shuffle_target_keys(spark, lake, tmp_path):
    orders = [{"order_id": synthetic_id("order", i)} for i in range(LINE_COUNT)]
    live_rows = [
        row | {"order_status": "shipped", "batch_id": LIVE_BATCH_ID}
        for row in (orders[5], {"order_id": "new"})
    ]
    exports = Exports(
        spark, write_exports(tmp_path / "exports", orders=orders + live_rows)
    )
    rebuild_silver(
        lake, BatchFilteredSource(exports, BATCHES), ["orders"]
    ).raise_on_failure()

    def run_merge():
        counts = (
            merge_live(lake, exports, ["orders"])
            .raise_on_failure()
            .by_table["orders"]
            .counts
        )
        assert (counts["rows_updated"], counts["rows_inserted"]) == (1, 1)

    assert 0 < measure_shuffle_bytes(spark, run_merge) < LINE_COUNT
