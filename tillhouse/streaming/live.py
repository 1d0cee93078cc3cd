"""End-to-end streaming job that processes live CSV uploads through Bronze, Silver and Gold."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tillhouse.deliveries import LIVE_BATCH_ID
from tillhouse.operators.columns import with_labels, union_by_name
from tillhouse.plans.bronze import load_new_live_files
from tillhouse.plans.incremental import refresh_gold
from tillhouse.plans.merge import merge_live
from tillhouse.plans.runs import Outcome, run_stage
from tillhouse.plans.upkeep import compact_if_needed
from tillhouse.settings import fact_names
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import Landing
from tillhouse.streaming.runner import MicroBatch, start


def start_live_flow(
    lake: Lake,
    landing: Landing,
    interval: str | None = None,
    *,
    bronze_only: bool = False,
) -> StreamingQuery:
    """Append each new live file to Bronze, merge it into Silver, and refresh the five Gold tables.

    The batches must already be loaded into Silver. This job reads files the same way as a batch load of 'live' and
    shares its progress, so the two can run in either order. Only a new file name triggers a micro-batch.
    """
    uploads_df = union_by_name(
        with_labels(landing.uploads(lake.specs[name]), table=name)
        for name in fact_names(lake.specs)
    )

    def load_bronze_table(name: str) -> Outcome:
        table = lake.bronze.table(name)
        spec = lake.specs[name]
        outcome = load_new_live_files(
            table, spec, landing, landing.files(spec, LIVE_BATCH_ID)
        )
        compact_if_needed(table)
        return outcome

    def process_batch(batch: MicroBatch) -> None:
        table_names = sorted(
            name for (name,) in batch.rows.select("table").distinct().collect()
        )
        run_stage(
            lake.spark, f"load {LIVE_BATCH_ID}", table_names, load_bronze_table
        ).raise_on_failure()
        if not bronze_only:
            merge_live(lake).raise_on_failure()
            refresh_gold(lake).raise_on_failure()

    return start(lake, "live_uploads", uploads_df, process_batch, interval)
