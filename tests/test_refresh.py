"""End-to-end tests of the pipeline from CSV files to Gold, through the Python API and the CLI."""

import json
import os

import pytest

from tests.market import generate_edge_case_dataset
from tests.support import (
    collect_sorted_rows,
    settings,
    write_exports,
    write_landing,
    write_source,
)
from tillhouse import refresh
from tillhouse.cli import main
from tillhouse.deliveries import LIVE_BATCH_ID

PROCESSING_TIME_COLUMNS = ("ingestion_timestamp", "cdc_merge_timestamp")


@pytest.fixture(scope="module")
def as_loaded(tmp_path_factory):
    """Write the edge-case dataset as Parquet exports, converting empty strings to null to match a CSV load."""
    tables = {
        name: rows
        for name, rows in generate_edge_case_dataset().items()
        if name != "staged"
    }
    normalised_tables = {
        name: [
            {key: None if value == "" else value for key, value in row.items()}
            for row in rows
        ]
        for name, rows in tables.items()
    }
    return write_exports(tmp_path_factory.mktemp("loaded"), **normalised_tables)


def all_tables(lake):
    return [
        table
        for layer in (lake.bronze, lake.silver, lake.gold)
        for table in layer.tables()
    ]


def test_cli_runs_stages_individually(spark, tmp_path, capsys):
    item = {"order_id": "a", "order_item_id": 1, "seller_id": "s", "price": "10"}
    landing_dir = write_landing(
        tmp_path / "landing",
        orders=[{"order_id": "a", "order_purchase_timestamp": "2023-01-01"}],
        order_items=[item, item | {"price": "12.5", "batch_id": LIVE_BATCH_ID}],
    )
    (tmp_path / "landing/raw/batch_1/carriers.csv").write_text(
        "code,name\n007, fast FREIGHT \n"
    )
    carriers_config = {
        "kind": "dimension",
        "source_file": "carriers.csv",
        "rules": [{"column": "name", "action": "initcap_trim"}],
    }
    (tmp_path / "tables.json").write_text(json.dumps({"carriers": carriers_config}))

    with settings(
        spark,
        {
            "spark.tillhouse.lake": str(tmp_path / "lake"),
            "spark.tillhouse.landing": landing_dir,
        },
    ):
        for command in ("load", "silver", "load live", "merge", "compact", "gold"):
            assert (
                main(["--settings", str(tmp_path / "tables.json"), *command.split()])
                == 0
            )
        assert (
            main(["run", "daily_sales_kpis", "--output", str(tmp_path / "kpis")]) == 0
        )

    assert collect_sorted_rows(
        spark.table("gold.seller_performance"), "seller_id", "total_revenue"
    ) == [("s", 12.5)]
    assert collect_sorted_rows(spark.table("silver.carriers"), "code", "name") == [
        ("007", "Fast Freight")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "kpis")), "revenue"
    ) == [(12.5,)]
    assert "succeeded" in capsys.readouterr().out


def test_cli_reports_failures_and_usage_errors(spark, tmp_path, capsys):
    assert main(["--lake", str(tmp_path), "--landing", str(tmp_path), "refresh"]) == 1
    assert "FAILED" in capsys.readouterr().out
    for invalid_args in (["load", "5"], ["silver"], ["run", "nothing"]):
        with pytest.raises(SystemExit):
            main(invalid_args)
    assert main(["list"]) == 0 and "daily_sales_kpis" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("status", "no tables"),
        ("run daily_sales_kpis", "does not exist"),
        ("follow", "lacks order_id"),
    ],
)
def test_cli_prints_one_line_error_for_invalid_paths_and_files(
    spark, tmp_path, capsys, command, complaint
):
    write_source(tmp_path, "orders", LIVE_BATCH_ID, "customer_id\na")
    assert (
        main(
            [
                "--lake",
                str(tmp_path / "mistyped"),
                "--landing",
                str(tmp_path),
                *command.split(),
            ]
        )
        == 1
    )
    [line] = capsys.readouterr().err.splitlines()
    assert complaint in line
