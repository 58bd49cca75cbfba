"""Helpers for Spark session creation, shared configuration and parallelism."""

from __future__ import annotations

import contextvars
import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8

_defaults_lock = threading.Lock()
_defaults_in_use: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session in the UTC time zone. Resource sizing is left to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("cityflow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the Python call site of every expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One streaming micro-batch generates more classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Above this many groups per task, sketch aggregates fall back to sort-based aggregation.
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4096")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys until the last context using them exits."""
    with _defaults_lock:
        managed_keys = [
            key
            for key in settings
            if (spark, key) in _defaults_in_use or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _defaults_in_use[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _defaults_in_use[spark, key] -= 1
                if not _defaults_in_use[spark, key]:
                    del _defaults_in_use[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` for each item in a thread pool so that small jobs can use idle cores.

    Every job runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose partitions would occupy at most half of the cores.

    Use before expensive per-row work: compressed JSON takes far more processing than its size
    suggests. Large inputs and streaming DataFrames are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > num_cores:
        return df
    return df.repartition(num_cores)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
