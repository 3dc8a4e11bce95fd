"""Code paths for hot keys and large tables return the same results as the default paths."""

import random
from collections import Counter
from datetime import datetime
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import companions, splits
from shelfrank.operators.cache_traffic import simulate_cache
from shelfrank.operators.companions import rank_co_purchased_items
from shelfrank.operators.day_spans import MAX_DATE_RANGES, DateRanges
from shelfrank.operators.delivery import repeat_rows
from shelfrank.operators.merchandising import compute_conversion_funnel
from shelfrank.operators.ordering import (
    add_next_occurrence_time,
    add_running_totals,
    with_global_index,
)
from shelfrank.operators.requests import RequestScorer, parse_ranking_requests
from shelfrank.plans.cache_sql import SERVE_THROUGH_CACHE
from shelfrank.plans.shared_sql import TIME_SPLIT_CTE
from shelfrank.schemas import EVENT_SCHEMA
from shelfrank.sources.models import load_model
from shelfrank.sources.tables import read_table
from tests.metrics import shuffled
from tests.tables import assert_same_rows, at, collect_rows, run_sql


def brute_force_co_purchases(orders, n):
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    order_counts = Counter(item for order in orders for item in order)
    rankings = {}
    for (item, other), count in sorted(
        pair_counts.items(), key=lambda kv: (-kv[1], kv[0])
    ):
        rankings.setdefault(item, []).append((other, count, count / order_counts[item]))
    return [
        (item, rank, *entry)
        for item, entries in rankings.items()
        for rank, entry in enumerate(entries[:n], start=1)
    ]


@pytest.mark.parametrize("small_order", [0, 4, 30])
def test_co_purchases_for_large_orders_match_brute_force(
    spark, monkeypatch, small_order
):
    monkeypatch.setattr(companions, "STRIPE_FAMILIES", 16)
    rng = random.Random(small_order)
    sizes = [150, 150, 90, 40, 25, 12, 12, 8, *(rng.randint(1, 4) for _ in range(80))]
    orders = [rng.sample(range(200), size) for size in sizes]
    order_lines = [
        (item, order_id) for order_id, order in enumerate(orders) for item in order
    ]
    events = [(None, None, "transaction", *line) for line in order_lines]

    result = rank_co_purchased_items(
        spark.createDataFrame(events * 2, EVENT_SCHEMA), 3, small_order
    )

    assert_same_rows(result, brute_force_co_purchases(orders, 3))


def test_very_large_orders_are_not_exploded_into_pairs(spark):
    """Enumerating all item pairs would produce 80 billion rows."""
    events = spark.range(400_000).selectExpr(
        "'transaction' AS event_type", "id DIV 2 AS item_id", "id % 2 AS transaction_id"
    )

    rankings = rank_co_purchased_items(events, 2)

    counts = rankings.groupBy("item_rank", "other_item_id", "shared_orders").count()
    assert_same_rows(
        counts, [(1, 0, 2, 199_999), (1, 1, 2, 1), (2, 1, 2, 199_998), (2, 2, 2, 2)]
    )


def test_overlapping_large_orders_shuffle_top_k_lists_instead_of_pairs(spark):
    in_order = np.random.default_rng(0).random((2000, 20)) < 0.5
    events = [
        (None, None, "transaction", *line) for line in np.argwhere(in_order).tolist()
    ]

    with shuffled(spark) as shuffle_metrics:
        result = collect_rows(
            rank_co_purchased_items(spark.createDataFrame(events, EVENT_SCHEMA), 10)
        )

    pair_counts = in_order.astype(int) @ in_order.T * (1 - np.eye(2000, dtype=int))
    top_ids = np.argsort(-pair_counts, axis=1, kind="stable")[:, :10]
    expected = [
        (item, n + 1, other, pair_counts[item, other])
        for (item, n), other in np.ndenumerate(top_ids)
    ]
    assert sorted(row[:4] for row in result) == expected
    num_items, depth, num_tiles = 2000, 11, 4
    assert shuffle_metrics.rows < 4 * num_items * depth * num_tiles < num_items**2 / 10


def test_funnel_counts_conversion_through_intermediate_cart_event(spark):
    journeys = {1: "cvcbc", 2: "cvbc", 3: "vcb", 4: "cvcb", 5: "vbc", 6: "cbv"}
    event_types = {"v": "view", "c": "addtocart", "b": "transaction"}
    events = [
        (at(hours=hour), visitor, event_types[step], 9, None)
        for visitor, steps in journeys.items()
        for hour, step in enumerate(steps)
    ]

    funnel = compute_conversion_funnel(spark.createDataFrame(events, EVENT_SCHEMA))

    assert_same_rows(funnel, [(9, 6, 5, 3, 0.5)])


@pytest.mark.parametrize("quiet_key_instants", [0, 3])
def test_hot_cache_key_outcomes_match_sql(spark, odd_shop, quiet_key_instants):
    requests = parse_ranking_requests(
        read_table(spark, odd_shop, "api_requests")
    ).filter("is_valid")
    recognised = RequestScorer(load_model(spark, odd_shop).factors).recognise(requests)
    cache = read_table(spark, odd_shop, "cached_responses")

    served = simulate_cache(recognised, cache, quiet_key_instants=quiet_key_instants)

    expected = run_sql(odd_shop, SERVE_THROUGH_CACHE)
    assert_same_rows(served.select(expected.column_names), expected)


def test_cutoffs_for_high_volume_days_match_sql(spark, monkeypatch, odd_shop):
    monkeypatch.setattr(splits, "SMALL_STRETCH", 1)

    cutoffs = splits.find_exact_cutoffs(
        read_table(spark, odd_shop, "raw_events"), [0.4, 0.6, 0.8, 1]
    )

    sql = f"WITH {TIME_SPLIT_CTE} SELECT cutoff FROM cutoffs ORDER BY percent_no"
    assert cutoffs == run_sql(odd_shop, sql)["cutoff"].to_pylist()


def test_global_index_is_contiguous_across_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "id * 7919 % 600000 AS value", "sha1(string(id)) AS pad"
    )

    indexed_df = with_global_index(df, [F.desc("value")], "position")

    assert indexed_df.rdd.getNumPartitions() > 1
    assert indexed_df.filter("position != 599999 - value").isEmpty()


def test_running_totals_accumulate_across_buckets(spark):
    amounts = [random.Random(step).randrange(5) for step in range(50)]
    rows = [(key, step, amounts[step]) for key in "ab" for step in range(50)]
    df = spark.createDataFrame(rows, "key string, step int, amount long")

    bucket = F.expr("step DIV 7")
    expected_totals = list(accumulate(amounts))

    for stride in (1, 16):
        totals = add_running_totals(
            df, ["key"], "step", bucket, ["amount"], df.step % stride == 0
        )

        assert_same_rows(
            totals,
            [(*row, expected_totals[row[1]]) for row in rows if row[1] % stride == 0],
        )


def test_next_occurrence_is_found_across_hour_boundaries(spark):
    occurs_by_minute = {0: False, 10: True, 20: False, 70: False, 500: True, 510: False}
    rows = [
        ("a", at(minutes=minute), occurs) for minute, occurs in occurs_by_minute.items()
    ]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, occurs boolean")

    result = add_next_occurrence_time(
        df, ["key"], "time", F.col("occurs"), "next", F.lit(True)
    )

    expected = [at(minutes=10)] * 2 + [at(minutes=500)] * 3 + [None]
    assert [
        time for (time,) in collect_rows(result.orderBy("time").select("next"))
    ] == expected


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 6), ("c", 7)], "name string, copies long"
    )

    repeated = repeat_rows(df, "copies", portion=3)

    assert Counter(collect_rows(repeated)) == {("a",): 1, ("b",): 6, ("c",): 7}


def test_date_ranges_cover_all_timestamps_and_skip_large_gaps(spark):
    times = [
        datetime(1970, 1, 21),
        datetime.max,
        *(at(days=3 * step) for step in range(40)),
    ]
    excluded = [datetime(2000, 1, 1), None]

    def make_df(values):
        return spark.createDataFrame(
            [(value,) for value in values], "time timestamp_ntz"
        )

    date_ranges = DateRanges.covering(make_df([*times, None]), "time")

    assert len(date_ranges.spans) == MAX_DATE_RANGES
    assert_same_rows(
        make_df(times + excluded).filter(date_ranges.hold(F.to_date("time"))),
        make_df(times),
    )
