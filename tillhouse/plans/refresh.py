"""End-to-end pipeline: ingest CSV batches into Bronze, build Silver, merge live rows and refresh Gold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from tillhouse.deliveries import BATCHES, LIVE_BATCH_ID, resolve_batch_id
from tillhouse.plans.bronze import load_batch, tables_of
from tillhouse.plans.incremental import refresh_gold
from tillhouse.plans.merge import merge_live
from tillhouse.plans.runs import FAILED, Outcome, RunReport
from tillhouse.plans.silver import rebuild_silver
from tillhouse.sources.lake import Lake, BatchFilteredSource
from tillhouse.sources.landing import Landing

ALL_BATCHES = (1, 2, 3, 4, "live")


def refresh(
    lake: Lake, landing: Landing, batches: Iterable[str | int] = ALL_BATCHES
) -> RunReport:
    """Load the numbered batches, build Silver from them, load and merge the live rows, and build Gold.

    Each table commits its input state atomically with its data, and is skipped while its inputs are unchanged.
    A rerun after an interruption therefore does only the remaining work, and a run with no new data is a no-op.
    New live rows alone do not trigger a rebuild: Silver and Gold are updated incrementally.
    A batch whose records have changed is replaced without affecting other rows; only `load_batch` does a full reset.
    The run stops after the first stage in which a table fails.
    """
    report = RunReport()
    for stage_report in _run_stages(
        lake, landing, {resolve_batch_id(batch): batch for batch in batches}
    ):
        report += stage_report
        if not report.succeeded:
            break
    return report


def _run_stages(
    lake: Lake, landing: Landing, batches: dict[str, str | int]
) -> Iterator[RunReport]:
    for batch_id in BATCHES:
        if batch_id in batches:
            yield _load_if_complete(lake, landing, batches[batch_id])
    # Live rows reach Silver only through the merge, even if an earlier run has already loaded them into Bronze.
    batch_source = BatchFilteredSource(lake.bronze, BATCHES)
    yield rebuild_silver(
        lake,
        batch_source,
        input_state=lambda name: _get_silver_dependencies(lake, name),
    )
    if LIVE_BATCH_ID in batches:
        yield _load_if_complete(lake, landing, batches[LIVE_BATCH_ID])
    yield merge_live(lake)
    yield refresh_gold(lake)


def _load_if_complete(lake: Lake, landing: Landing, batch: str | int) -> RunReport:
    """Load a batch if all of its sources are present; otherwise report the missing ones as failures."""
    batch_id = resolve_batch_id(batch)
    specs = [lake.specs[name] for name in tables_of(lake.specs, batch_id)]
    failures = {
        (f"check {batch_id}", spec.name): Outcome(
            FAILED, message=f"No source at {landing.path(spec, batch_id)}"
        )
        for spec in specs
        if not landing.files(spec, batch_id)
    }
    return (
        RunReport(failures)
        if failures
        else load_batch(lake, landing, batch, only_changed=True)
    )


def _get_silver_dependencies(lake: Lake, name: str) -> list[str | int | None]:
    """Return a Silver table's spec and batch checksums, followed recursively by those of its lookup table."""
    spec = lake.specs.get(name)
    metadata = lake.bronze.table(name).snapshot().marks
    direct_deps = [
        repr(spec),
        *(metadata.get(batch_id, {}).get("checksum") for batch_id in BATCHES),
    ]
    return (
        direct_deps + _get_silver_dependencies(lake, spec.lookup.table)
        if spec and spec.lookup
        else direct_deps
    )
