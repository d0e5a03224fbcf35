"""Spark session setup and shared helpers for concurrent execution and progress logging."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# These settings don't affect results; the jobs run in any session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE uses runtime sizes, and a price list of a few million products is worth broadcasting.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "128m",
    # A task writes to a few partitions at most, so concurrent writers avoid sorting by partition.
    _MAX_WRITERS_CONF: "6",
    # A run reuses more distinct query plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs over a millisecond for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference count: a session appears once per active `unsorted_writes` block overriding its config.
_sessions_in_use: list[SparkSession] = []
_sessions_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, so that small tables don't leave the cluster idle.

    Waits for all jobs before returning or raising, so no write continues after a reported failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so partitioned writes avoid a sort and spill.

    Has no effect if the session already enables them. Contexts may overlap across threads, and the
    last one to exit restores the setting.
    """
    with _sessions_lock:
        if (
            needs_override := spark in _sessions_in_use
            or spark.conf.get(_MAX_WRITERS_CONF) == "0"
        ):
            spark.conf.set(_MAX_WRITERS_CONF, SESSION_DEFAULTS[_MAX_WRITERS_CONF])
            _sessions_in_use.append(spark)
    try:
        yield
    finally:
        with _sessions_lock:
            if needs_override:
                _sessions_in_use.remove(spark)
                if spark not in _sessions_in_use:
                    spark.conf.set(_MAX_WRITERS_CONF, "0")


def log_stored(step: str) -> None:
    """Log a completed step. This is the default progress callback."""
    logger.info("stored %s", step)
