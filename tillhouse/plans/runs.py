"""Parallel execution of pipeline stages, with per-table outcome reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from tillhouse.session import run_in_parallel
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

OK, SKIPPED, FAILED = "ok", "skipped", "failed"

# Commit metadata key for the input state that a derived table was built from.
BUILT_FROM = "built_from"


@dataclass(frozen=True)
class Outcome:
    """A stage's result for one table. `rows` is the loaded or final row count; `counts` holds detailed metrics."""

    status: str = OK
    rows: int = 0
    message: str = ""
    counts: Mapping[str, int] = field(default_factory=dict)

    def __str__(self) -> str:
        details = [f"{name}={count:,}" for name, count in self.counts.items()]
        return " ".join(
            [f"{self.status:<7} {self.rows:>14,} rows", *details, self.message]
        ).rstrip()

    @property
    def log_level(self) -> int:
        if self.status == FAILED:
            return logging.ERROR
        return logging.WARNING if self.status == OK and self.message else logging.INFO


class RunFailedError(RuntimeError):
    """At least one table failed; the others were still processed."""


@dataclass(frozen=True)
class RunReport:
    """Outcomes keyed by stage and table name, in stage execution order."""

    outcomes: Mapping[tuple[str, str], Outcome] = field(default_factory=dict)

    def __add__(self, other: RunReport) -> RunReport:
        return RunReport({**self.outcomes, **other.outcomes})

    def __str__(self) -> str:
        lines = [
            f"{stage:<18} {table:<22} {outcome}"
            for (stage, table), outcome in self.outcomes.items()
        ]
        return "\n".join([*lines, self.verdict])

    @property
    def verdict(self) -> str:
        return f"{'succeeded' if self.succeeded else 'FAILED'}: {self.total_rows:,} rows in all"

    @property
    def by_table(self) -> dict[str, Outcome]:
        """The latest outcome for each table."""
        return {table: outcome for (_, table), outcome in self.outcomes.items()}

    @property
    def total_rows(self) -> int:
        return sum(outcome.rows for outcome in self.outcomes.values())

    @property
    def succeeded(self) -> bool:
        return all(outcome.status != FAILED for outcome in self.outcomes.values())

    def counts_table(
        self, spark: SparkSession, metric_names: Sequence[str]
    ) -> DataFrame:
        """Return one row per table with table_name and the requested metrics from its latest outcome."""
        rows = [
            struct(
                lit(table).alias("table_name"),
                *(
                    lit(outcome.counts.get(name)).cast("bigint").alias(name)
                    for name in metric_names
                ),
            )
            for table, outcome in self.by_table.items()
        ]
        return spark.tvf.inline(array(*rows))

    def raise_on_failure(self) -> RunReport:
        if not self.succeeded:
            raise RunFailedError(str(self))
        return self


def run_stage(
    spark: SparkSession,
    stage: str,
    tables: Iterable[str],
    process_table: Callable[[str], Outcome],
) -> RunReport:
    """Run `process_table` for all tables in parallel. A failure is reported without stopping the other tables."""

    def try_process_table(table: str) -> tuple[tuple[str, str], Outcome]:
        try:
            outcome = process_table(table)
        except Exception as error:
            log.debug("%s %s raised", stage, table, exc_info=True)
            outcome = Outcome(FAILED, message=root_cause(error))
        log.log(outcome.log_level, "%s %s: %s", stage, table, outcome)
        return (stage, table), outcome

    report = RunReport(dict(run_in_parallel(spark, try_process_table, tables)))
    log.info("%s %s", stage, report.verdict)
    return report


def root_cause(error: Exception) -> str:
    """Return a one-line description of the root cause, unwrapping nested JVM exceptions."""
    lines = f"{type(error).__name__}: {error}".splitlines()
    causes = [
        line.partition(": ")[2]
        for line in lines
        if line.startswith(("Caused by: ", ": "))
    ]
    return causes[-1] if causes else lines[0]


def skip_table(
    table: Table, reason: str, counts: Mapping[str, int] | None = None
) -> Outcome:
    """Return a skipped outcome, first registering the table if an interrupted run left it unregistered."""
    if table.exists() and not table.is_registered():
        table.register()
    return Outcome(SKIPPED, message=reason, counts=counts or {})
