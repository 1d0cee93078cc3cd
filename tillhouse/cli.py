"""Command-line interface with one subcommand per pipeline stage, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillhouse.catalogue import discover_jobs
from tillhouse.deliveries import LIVE_BATCH_ID
from tillhouse.marketplace import TABLES
from tillhouse.plans.bronze import load_batch, load_new_live_files
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.gold import rebuild_gold
from tillhouse.plans.merge import merge_live
from tillhouse.plans.refresh import ALL_BATCHES, refresh
from tillhouse.plans.rollback import roll_back_batch
from tillhouse.plans.runs import RunReport
from tillhouse.plans.silver import rebuild_silver
from tillhouse.plans.upkeep import compact_lake
from tillhouse.quality.inventory import table_sizes
from tillhouse.session import build_session
from tillhouse.settings import index_specs, fact_names, specs_from_dicts
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import Landing
from tillhouse.sources.tables import MissingTableError
from tillhouse.streaming.live import start_live_flow

BATCH_NAMES = [str(batch) for batch in ALL_BATCHES]

# Caused by invalid paths, files or settings. The messages are self-explanatory, so no traceback is shown.
USER_ERRORS = (AnalysisException, FileNotFoundError, MissingTableError, ValueError)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 if the command or any of its tables failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        report = args.action(args)
    except USER_ERRORS as error:
        print(f"tillhouse {args.command}: {error}".splitlines()[0], file=sys.stderr)
        return 1
    if report is None:
        return 0
    print(report)
    return 0 if report.succeeded else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Order data from CSV deliveries to Gold tables."
    )
    parser.add_argument(
        "--lake",
        help="root folder of the lake (default: Spark setting spark.tillhouse.lake)",
    )
    parser.add_argument(
        "--landing",
        help="folder with raw/batch_N and live (default: spark.tillhouse.landing)",
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="JSON file of table settings that add to or replace the nine",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[Arguments], RunReport | None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "run all stages in order, skipping what is up to date"
    )
    refresh_parser.add_argument(
        "--batches", nargs="+", default=BATCH_NAMES, choices=BATCH_NAMES
    )

    load_parser = add_command(
        "load", _load, "load one delivery into Bronze; batch 1 starts over"
    )
    load_parser.add_argument("batch", nargs="?", default="1", choices=BATCH_NAMES)

    withdraw_parser = add_command(
        "withdraw",
        _withdraw,
        "take a faulty delivery out of the Bronze, Silver and Gold facts",
    )
    withdraw_parser.add_argument("batch", choices=BATCH_NAMES)

    erase_parser = add_command(
        "erase",
        _erase,
        "move to a new lake without the personal data of long-inactive customers",
    )
    erase_parser.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="their last purchase precedes this day",
    )
    erase_parser.add_argument(
        "--into",
        required=True,
        help="root folder of the new lake; destroy the old one afterwards",
    )

    add_command(
        "silver",
        lambda args: rebuild_silver(_open_lake(args)),
        "rebuild Silver from Bronze",
    )
    add_command(
        "merge",
        lambda args: merge_live(_open_lake(args)),
        "merge the live rows of Bronze into Silver",
    )
    add_command(
        "gold", lambda args: rebuild_gold(_open_lake(args)), "rebuild Gold from Silver"
    )
    add_command(
        "compact",
        lambda args: compact_lake(_open_lake(args)),
        "work pending changes in and combine small files",
    )
    add_command(
        "status", _print_status, "count the rows of every Bronze, Silver and Gold table"
    )

    follow_parser = add_command(
        "follow", _run_stream, "stream live files through Bronze and Silver into Gold"
    )
    follow_parser.add_argument(
        "--every",
        help="keep looking this often, e.g. '15 minutes' (default: catch up and end)",
    )

    add_command(
        "list",
        _list_jobs,
        "list the jobs, audits, reports, streams and models that `run` accepts",
    )
    run_parser = add_command(
        "run", _run_job, "run one of them and show or save its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", help="folder of raw Parquet exports (default: the lake)"
    )
    run_parser.add_argument(
        "--output", help="new folder to write the result to as Parquet"
    )
    return parser


def _refresh(args: Arguments) -> RunReport:
    return refresh(_open_lake(args), _open_landing(args), args.batches)


def _load(args: Arguments) -> RunReport:
    return load_batch(_open_lake(args), _open_landing(args), args.batch)


def _withdraw(args: Arguments) -> RunReport:
    return roll_back_batch(_open_lake(args), args.batch)


def _erase(args: Arguments) -> RunReport:
    lake = _open_lake(args)
    return erase_inactive_customers(
        lake, Lake(lake.spark, args.into, lake.specs), args.before
    )


def _run_stream(args: Arguments) -> None:
    lake = _open_lake(args)
    landing = _open_landing(args)
    # Load pending files first so that any errors in them are reported without a streaming query stack trace.
    for name in fact_names(lake.specs):
        load_new_live_files(
            lake.bronze.table(name),
            lake.specs[name],
            landing,
            landing.files(lake.specs[name], LIVE_BATCH_ID),
        )
    start_live_flow(lake, landing, args.every).awaitTermination()


def _print_status(args: Arguments) -> None:
    lake = _open_lake(args)
    sizes = table_sizes(lake).collect()
    if not sizes:
        raise MissingTableError(f"There are no tables at {lake.root}")
    for layer, table, row_count in sizes:
        print(f"{layer:<7} {table:<24} {row_count:>16,} rows")


def _list_jobs(_: Arguments) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:<34} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: Arguments) -> None:
    job = discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"There is no job {args.job}; see `tillhouse list`")
    options = (
        {"lake_dir": args.lake}
        if "lake_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(_get_session(args), args.data or _folder(args, "lake"), **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _get_session(args: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(f"tillhouse {args.command}")


def _open_lake(args: Arguments) -> Lake:
    custom_specs = (
        specs_from_dicts(json.loads(args.settings.read_text("utf-8")))
        if args.settings
        else {}
    )
    return Lake(
        _get_session(args),
        _folder(args, "lake"),
        index_specs(*(TABLES | custom_specs).values()),
    )


def _open_landing(args: Arguments) -> Landing:
    return Landing(_get_session(args), _folder(args, "landing"))


def _folder(args: Arguments, option_name: str) -> str:
    folder = getattr(args, option_name) or _get_session(args).conf.get(
        f"spark.tillhouse.{option_name}", None
    )
    if not folder:
        raise SystemExit(f"Pass --{option_name} or set spark.tillhouse.{option_name}")
    return folder
