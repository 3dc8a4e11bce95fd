"""Helpers for collecting Spark execution metrics in tests."""

from contextlib import contextmanager
from types import SimpleNamespace


@contextmanager
def shuffled(spark):
    """Yield an object whose ``rows`` is set on exit to the block's shuffle write record count."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace(rows=None)
    start_stage_id = _next_stage_id(spark)
    yield metrics
    end_stage_id = _next_stage_id(spark)
    status_store = scala_context.statusStore()
    # Spark evicts skipped stages from the status store early, so ignore stages with no info.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id, end_stage_id),
    )
    metrics.rows = sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def _next_stage_id(spark):
    """Run a single-stage job and return its stage ID."""
    tracker = spark.sparkContext.statusTracker()
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)
