"""Spark session setup and helpers for parallelism and progress logging."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, Thread
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every training iteration leaves shuffle files and checkpoints; clean them up promptly.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "3min",
    # Streaming and iterative jobs rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 4


def start_session(
    name: str = "shelfrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Jobs do not require these settings."""
    conf = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_compute_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound stages."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    shuffle_partitions = int(configured) if configured.isdigit() else 1
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def reporting_progress(
    spark: SparkSession, work: str, seconds: float
) -> Iterator[None]:
    """Log the task progress of active stages every ``seconds`` seconds, labeled with ``work``."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()

    def log_progress() -> None:
        while not stop_event.wait(seconds):
            if stages := list(
                filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
            ):
                completed = sum(stage.numCompletedTasks for stage in stages)
                log.info(
                    "%s: %d of %d tasks done",
                    work,
                    completed,
                    sum(s.numTasks for s in stages),
                )

    reporter = Thread(target=log_progress, daemon=True)
    reporter.start()
    try:
        yield
    finally:
        stop_event.set()
        reporter.join()
