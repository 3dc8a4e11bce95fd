"""Test that approximate results stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from shelfrank.plans.event_store import approx_heavy_keys
from tests.tables import collect_rows, read_table_rows, write_table


@pytest.fixture(params=["medium_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, expected, approx_column):
    """Assert that rows match exactly, except for a small tolerance on ``approx_column``."""
    index = expected.column_names.index(approx_column)

    def key_by_other_columns(rows):
        return {
            row[:index] + row[index + 1 :]: row[index] for row in collect_rows(rows)
        }

    estimates = key_by_other_columns(actual)
    exact_counts = key_by_other_columns(expected)
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(3, 0.25 * count) for error, count in errors)
    assert sum(error <= max(1, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def get_values_near_percentile(sorted_values, percentile):
    """Return the values whose rank is within one percentage point of ``percentile``."""
    min_rank = max(math.floor(len(sorted_values) * (percentile - 1) / 100), 1)
    return sorted_values[
        min_rank - 1 : math.ceil(len(sorted_values) * (percentile + 1) / 100)
    ]


def assert_heavy_keys(spark, data_dir):
    events = read_table_rows(data_dir, "raw_events")
    exact_counts = Counter(
        key for e in events for key in (("visitor", e[1]), ("item", e[3]))
    )
    estimates = {
        row[:2]: row[2] for row in collect_rows(approx_heavy_keys(spark, data_dir))
    }

    def get_frequent_keys(min_share):
        return {
            key
            for key in exact_counts
            if key[1] is not None and exact_counts[key] >= min_share * len(events)
        }

    assert get_frequent_keys(0.002) <= estimates.keys() <= get_frequent_keys(0.001)
    assert all(
        abs(estimates[key] - exact_counts[key]) <= 0.001 * len(events)
        for key in estimates
    )


def test_heavy_keys(spark, shop):
    assert_heavy_keys(spark, shop)


def test_heavy_keys_when_cardinality_far_exceeds_counter_capacity(spark, data_dir):
    visitor_ids = [2**60 + i % 500 if i % 500 < 50 else i for i in range(200_000)]
    write_table(
        data_dir,
        "raw_events",
        [(None, visitor_id, None, None, None) for visitor_id in visitor_ids],
    )

    assert_heavy_keys(spark, data_dir)
