"""Test that disk usage during training stays bounded regardless of the number of iterations."""

import time
from contextlib import ExitStack
from glob import glob

import numpy as np
import pytest
from shelfrank.plans.updating import train_until_stable
from shelfrank.sources import scratch
from shelfrank.sources.scratch import IterationTables, get_checkpoint_dir, workspace


def list_materialized_tables(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    return {*glob(f"{checkpoint_dir}/scratch-*"), *glob(f"{checkpoint_dir}/*/rdd-*")}


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in glob(f"{local_dir}/*/shuffle_*.data")
    }


def list_new_shuffle_files(spark, existing_files):
    """Return new shuffle files that remain after waiting up to 10 seconds for Spark's cleanup."""
    deadline = time.monotonic() + 10
    while (
        new_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return new_files


@pytest.fixture
def scores(spark):
    return spark.range(400).selectExpr(
        "id % 40 AS visitor_id", "id % 23 AS item_id", "2L AS score"
    )


def test_materialized_iteration_leaves_no_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)

    materialized_df = IterationTables(spark).next_step()(
        spark.range(100).repartition(3)
    )

    assert not list_new_shuffle_files(spark, existing_files)
    assert materialized_df.count() == 100


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_workspace_exits(spark):
    with ExitStack() as stack:
        with workspace(spark):
            stack.enter_context(workspace(spark))
        assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "false"
