"""Check that work is partitioned for scale, as far as query plans and small tables can show."""

import re

import pytest
from pyspark.sql import functions as F

from shelfrank.functions.scoring import DOT
from shelfrank.operators import shuffles, tiles
from shelfrank.operators.shuffles import materialize_lookup_table, repartition_evenly
from shelfrank.operators.splits import drop_cold_start_pairs
from shelfrank.operators.tiles import RANKING_SCHEMA, Tiling, make_ranking_search
from shelfrank.sources.tables import read_table
from tests.tables import collect_rows


@pytest.fixture
def shuffling(spark):
    """Return a session that plans small tables like large ones, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def count_rows_per_partition(df):
    return [
        count for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]


def test_drop_cold_start_pairs_uses_skew_join_for_hot_visitor(shuffling, final_plan):
    pairs = shuffling.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS visitor_id",
        "id % 500 AS item_id",
        "sha1(string(id)) AS padding",
    )

    assert "skew=true" in final_plan(drop_cold_start_pairs(pairs, pairs))


def test_repartition_stays_even_when_aqe_switches_to_broadcast_join(shuffling):
    shuffling.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    df = shuffling.range(20_000, numPartitions=2).selectExpr("id + 1 AS key")
    joined = df.join(df.filter("key % 2 = 0").distinct(), "key", "left_semi")

    assert (
        max(count_rows_per_partition(repartition_evenly(joined, "key"))) < 10_000 / 20
    )


def test_hot_shard_search_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MIN_QUERIES_PER_TILE", 10)
    vectors = spark.range(4000).selectExpr(
        "id", "array(float(id)) AS factors", "0 AS shard"
    )
    queries = vectors.selectExpr("id AS query_id", "factors", "shard", "1 AS depth")
    candidates = vectors.filter("id < 5").withColumnRenamed("id", "candidate_id")
    tiling = Tiling(queries, shard_count=1)

    result = tiling.search(
        queries, candidates, DOT, make_ranking_search("depth"), RANKING_SCHEMA
    )

    assert max(count_rows_per_partition(result)) < 4000 / 6


def test_few_queries_with_large_depth_are_distributed_across_tiles(spark):
    vectors = spark.range(2000).selectExpr(
        "id", "array(float(id)) AS factors", "0 AS shard"
    )
    queries = vectors.selectExpr("id AS query_id", "factors", "shard", "8000 AS depth")
    candidates = vectors.filter("id < 5").withColumnRenamed("id", "candidate_id")
    tiling = Tiling(queries, shard_count=1)

    result = tiling.search(
        queries, candidates, DOT, make_ranking_search("depth"), RANKING_SCHEMA
    )

    partition_sizes = count_rows_per_partition(result)
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 2000 / 6


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, True), (99, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    shuffling, monkeypatch, final_plan, limit, is_broadcast
):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_ROWS", limit)

    plan = final_plan(
        shuffling.range(1000).join(materialize_lookup_table(shuffling.range(100)), "id")
    )

    assert ("Broadcast" in plan) == is_broadcast
