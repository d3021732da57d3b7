"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results; they only speed up large or skewed workloads.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task that writes to more output partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_writes_lock = Lock()
_active_write_sessions: list[SparkSession] = []
_overridden_sessions: list[SparkSession] = []


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, leaving memory, cores and checkpoint directory to the cluster."""
    builder = SparkSession.builder.appName("staycast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it ends, instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Keep one file writer open per output partition. By default each task sorts, and therefore buffers, all its rows.

    An existing session limit on open files is respected. Writes may overlap, so the last to finish restores the setting.
    """
    with _writes_lock:
        if spark.conf.get(_MAX_FILE_WRITERS_KEY) == "0":
            spark.conf.set(_MAX_FILE_WRITERS_KEY, MAX_OPEN_FILES)
            _overridden_sessions.append(spark)
        _active_write_sessions.append(spark)
    try:
        yield
    finally:
        with _writes_lock:
            _active_write_sessions.remove(spark)
            while _overridden_sessions and not _active_write_sessions:
                _overridden_sessions.pop().conf.unset(_MAX_FILE_WRITERS_KEY)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], max_workers: int = 10
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so that short ones share the cluster, and return their results.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
