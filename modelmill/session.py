"""Spark session configuration, shared scratch paths and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use RocksDB because streaming state retains every ID seen and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "modelmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session, or create one with `settings` overriding the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    configured_builder = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or configured_builder.getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, where every executor can read and write."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/modelmill/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelmill-"))
    return sc.getCheckpointDir()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], parallelism: int = 4
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
