"""Helpers for creating a SparkSession and running independent jobs concurrently."""

import logging
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import PythonException
from pyspark.sql import SparkSession

T = TypeVar("T")

_LOG = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 12

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen for wide tables easily exceeds this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches are grouped by column. Above this many keys per task, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Streaming queries keep state for every request seen, which is too much to hold on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Saves about 40 ms per Python task. Local only: a cluster's temp directory may exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. All jobs also work with an externally created session."""
    defaults = SESSION_SETTINGS | (
        LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("tabwright").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def attempt(job: Callable[[], T]) -> tuple[T | None, str | None]:
    """Run a non-fatal step and return ``(result, None)``, or ``(None, message)`` with a one-line error message."""
    try:
        return job(), None
    except Exception as error:
        message = format_root_cause(error)
        _LOG.warning(
            "Going on after a failed step: %s",
            message,
            exc_info=_LOG.isEnabledFor(logging.DEBUG),
        )
        return None, message


def format_root_cause(error: Exception) -> str:
    """Return an error's root cause message, without the JVM stack trace."""
    lines = str(error).strip().splitlines() or [type(error).__name__]
    causes = [
        line.removeprefix("Caused by: ")
        for line in lines
        if line.startswith("Caused by: ")
    ]
    return (
        causes[-1] if causes else lines[-1 if isinstance(error, PythonException) else 0]
    )
