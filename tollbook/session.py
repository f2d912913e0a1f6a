"""Spark session setup and shared storage for intermediate results.

Intermediate results are written under ``spark.checkpoint.dir``. Nothing is stored only in executor
memory or on local disk, so losing an executor causes a retry rather than a job failure.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tollbook import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.tollbook.outputFolder"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of compressed usage data is about 90,000 events to parse, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Jobs share their cleaning stages, so a larger codegen cache lets them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streams never drop late events, so on a cluster their state outgrows the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_shared_folder_lock = threading.Lock()
_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also work with any other session."""
    builder = SparkSession.builder.appName("tollbook").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if not is_local(spark):
        for key, value in CLUSTER_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not configured_folder and not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_folder or tempfile.mkdtemp(prefix="tollbook-")
            )
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, path = filesystem.resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


def create_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new output path for a built-in query: under ``spark.tollbook.outputFolder`` if set, else temporary."""
    output_root = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    return (
        f"{output_root}/{prefix}-{uuid.uuid4().hex}"
        if output_root
        else create_scratch_folder(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Intended for long-running applications."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, path = filesystem.resolve_path(spark, folder)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Use this to avoid recomputing an expensive result or to truncate lineage in a loop. Downstream steps
    get accurate size statistics for join planning and benefit from column pruning.
    """
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint_preserving_order(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitions and the row order within each."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Exceptions propagate to the caller."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
