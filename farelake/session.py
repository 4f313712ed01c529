"""Spark session utilities: configuration, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Config keys for the maximum broadcast size in bytes, the maximum rows per group sorted in a single task,
# and the target rows per task when grouping full trip records.
MAX_BROADCAST_BYTES = "spark.farelake.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.farelake.maxGroupRows"
ROWS_PER_TASK = "spark.farelake.rowsPerTask"
_DEFAULT_LIMITS = {
    MAX_BROADCAST_BYTES: 64 * 2**20,
    MAX_GROUP_ROWS: 100_000,
    ROWS_PER_TASK: 250_000,
}

_CONCURRENT_JOBS = 8

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = "32"

# Spark settings tuned for these jobs. They do not affect results.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    _OPEN_FILES_SETTING: _OPEN_FILES_PER_TASK,
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "farelake") -> SparkSession:
    """Get or create a SparkSession for the CLI. Master, memory and storage settings come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the configured size limit or its default. Limits affect plan selection, never results."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def enable_concurrent_partition_writers(spark: SparkSession) -> None:
    """Let tasks keep a file writer open per output partition, unless the session already configures this.

    Otherwise each task buffers all its rows to sort them by partition. The setting is not restored
    afterwards, as that would break a write that another thread has already planned without the sort.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES_PER_TASK)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset and get a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared scratch root."""
    return f"{get_scratch_root(spark)}/farelake/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    scratch_root = get_scratch_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return df.checkpoint()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group and tags. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
