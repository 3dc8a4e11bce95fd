"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import runs_locally
from shelfrank.sources.files import Folder, ScratchFolder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Float values rarely repeat, so compression and dictionary encoding only add overhead.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

_folder_lock = threading.Lock()
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if checkpoint_dir is None:
            if not runs_locally(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shelfrank-")
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a unique path on shared storage if none is given."""
    return output_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on application exit.

    Use this for long, narrow tables that a batch job reads several times. Parquet is much smaller
    and faster to read than a checkpoint for such tables.
    """
    spark = rows.sparkSession
    return _write_and_read_back(
        rows, Folder(spark, get_checkpoint_dir(spark)).new_scratch_path()
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``scratch_table`` whose tables are deleted when the context exits.

    Within the context, Spark also deletes each step's shuffle files as soon as its output is
    written. Peak shuffle disk usage is then that of the largest step, not the sum of all steps.
    """
    with _shuffle_cleanup_enabled(spark), Folder(
        spark, get_checkpoint_dir(spark)
    ).temporary() as temp_dir:
        yield lambda rows: _write_and_read_back(rows, f"{temp_dir}/{uuid.uuid4().hex}")


class IterationTables:
    """Temporary factor tables for iterative jobs in which each step reads only the previous one.

    Spark retains shuffle files and checkpoints until JVM garbage collection runs. This class
    deletes a step's shuffle files as soon as its output is written, and the tables of step N when
    step N + 2 starts. The last two steps are retained until ``close`` or application exit.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, get_checkpoint_dir(spark))
        self._steps: list[ScratchFolder] = []

    def next_step(self) -> Materializer:
        """Start a new step and return a function that materializes its tables."""
        self._keep_last(1)
        step_dir = self._folder.new_scratch()
        self._steps.append(step_dir)

        def materialize_table(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(rows.sparkSession):
                return _write_and_read_back(
                    rows,
                    f"{step_dir.path}/{uuid.uuid4().hex}",
                    **_UNCOMPRESSED_WRITE_OPTIONS,
                )

        return materialize_table

    def close(self) -> None:
        """Delete all remaining tables."""
        self._keep_last(0)

    def _keep_last(self, count: int) -> None:
        while len(self._steps) > count:
            self._steps.pop(0).remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write until the last thread exits the context."""
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_KEY, _previous_cleanup_settings.pop(spark)
                )


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
