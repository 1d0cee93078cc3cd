"""Spark session configuration, DataFrame materialization and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillhouse.sources.files import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# Most stored bytes are random hexadecimal IDs. zstd halves their size; Spark's default codec does not compress them.
PARQUET_CODEC = "zstd"

# Defaults, applied only to keys that are not already set on the session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type keeps the min/max statistics needed for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state retains every key, so it must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "tillhouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism come from spark-submit or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return prepare(
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def prepare(
    spark: SparkSession, extra_defaults: dict[str, str] | None = None
) -> SparkSession:
    """Set the session time zone to UTC, which all date logic assumes, and apply defaults for unset config keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in (PREFERRED_SETTINGS | (extra_defaults or {})).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcasts_allowed(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may do without that setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = context.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the directory from `get_checkpoint_dir`."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet under the checkpoint directory and read them back.

    The copy survives executor loss and truncates the lineage. It also gives Spark accurate size statistics, so
    downstream joins broadcast it only if it really is small.
    """
    return _write_and_read(
        rows, new_scratch_dir(rows.sparkSession, "step"), rows.sparkSession
    )


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    return materialize_and_aggregate(rows, count("*"))


def materialize_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute `agg_expr` over them in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, agg_expr.alias("figure")))
    return materialized, observation.get["figure"]


@contextmanager
def temporary_copy(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Yield a materialized copy of `rows` and delete it on exit, so long-running streams do not accumulate files.

    The copy is bound to the `reader` session, which defaults to the session of `rows`.
    """
    spark = reader or rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir) as temp_dir:
        yield _write_and_read(rows, temp_dir, spark)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `func` for each item as concurrent Spark jobs, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _write_and_read(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    # Disabling dictionary encoding doubles write speed and makes file size a better estimate of in-memory size.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
