"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

import csv
import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.deliveries import ALL_BATCH_IDS, LIVE_BATCH_ID
from tillhouse.marketplace import TABLES
from tillhouse.statements import Statements

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# File name and schema of each input other than the nine raw tables.
OTHER_INPUTS = {
    "staged": (
        "staged_csv_lines",
        {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    ),
    "wholesale_lines": (
        "lineitem",
        {
            "l_orderkey": "bigint",
            "l_linenumber": "int",
            "l_suppkey": "bigint",
            "l_quantity": "double",
            "l_returnflag": "string",
        },
    ),
    "wholesale_orders": (
        "orders",
        {"o_orderkey": "bigint", "o_orderpriority": "string"},
    ),
}

REFERENCE_QUERIES = Statements()


def get_export_layout(table_name):
    """Return the file name and column types of an input table."""
    if table_name in OTHER_INPUTS:
        return OTHER_INPUTS[table_name]
    fact_metadata = {
        "batch_id": "string",
        "line_no": "bigint",
        "arrived_at": "timestamp",
    }
    return f"raw_{table_name}", {
        **TABLES[table_name].columns,
        **(fact_metadata if TABLES[table_name].is_fact else {"line_no": "bigint"}),
    }


def with_row_defaults(rows):
    """Fill in missing metadata on row dictionaries: batch 1, a fixed arrival time and sequential line numbers."""
    defaults = {"batch_id": "batch_1", "arrived_at": datetime(2023, 1, 1)}
    return [
        defaults | {"line_no": line_no} | row
        for line_no, row in enumerate(rows, start=1)
    ]


def build_arrow_table(table_name, rows):
    columns = get_export_layout(table_name)[1]
    return pa.Table.from_pylist(
        with_row_defaults(rows),
        pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def write_exports(data_dir, **tables):
    """Write all inputs as Parquet files. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in (*TABLES, *OTHER_INPUTS):
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            f"{data_dir}/{get_export_layout(table_name)[0]}.parquet",
        )
    return str(data_dir)


def write_source(landing_dir, table_name, batch_id, text):
    """Write CSV text to the landing path for the given table and batch."""
    path = Path(
        landing_dir,
        "live" if batch_id == LIVE_BATCH_ID else f"raw/{batch_id}",
        TABLES[table_name].source_file,
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def write_landing(landing_dir, batch_ids=ALL_BATCH_IDS, **tables):
    """Write source CSV files for the given batches. Omitted tables get header-only files."""
    for table_name, spec in TABLES.items():
        columns = [
            column
            for column in get_export_layout(table_name)[1]
            if column != "batch_id"
        ]
        for batch_id in batch_ids if spec.is_fact else set(batch_ids) & {"batch_1"}:
            with write_source(landing_dir, table_name, batch_id, "").open(
                "w", encoding="utf-8", newline=""
            ) as file:
                writer = csv.DictWriter(
                    file, columns, extrasaction="ignore", dialect="unix"
                )
                writer.writeheader()
                writer.writerows(
                    row
                    for row in with_row_defaults(tables.get(table_name, []))
                    if row["batch_id"] == batch_id
                )
    return str(landing_dir)


def query_duckdb(data_dir, sql):
    """Run SQL in DuckDB over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def run_reference_query(data_dir, query_name):
    """Run the named reference query in DuckDB and return its result."""
    return query_duckdb(data_dir, REFERENCE_QUERIES.text(query_name))


def collect_records(result):
    """Return the rows of a DataFrame or Arrow table as dictionaries, with naive UTC timestamps."""
    return _to_normalised_arrow(result).to_pylist()


def collect_sorted_rows(result, *columns):
    """Return the given columns (all by default) as sorted row tuples, nulls first."""
    rows = [
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    ]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_results_equal(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _to_normalised_arrow(actual), _to_normalised_arrow(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by `action()`, allowing only explicit broadcasts to simulate large tables."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_stage_ids
    )


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException to bypass normal error handling."""


def crash_when(condition):
    """Return a hook that crashes just before a version is published if `condition(table, version)` is true."""

    def pre_commit_hook(table, version):
        if condition(table, version):
            raise SimulatedCrash(table)

    return pre_commit_hook


def _to_normalised_arrow(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(value):
    return value is not None, round(value, 7) if isinstance(value, float) else value


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return found == wanted
