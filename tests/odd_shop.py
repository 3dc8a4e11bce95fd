"""Generate a small e-commerce dataset of edge cases.

All data is synthetic, and much of the text is intentionally malformed. Timestamps are coarse-grained
so that ties and exact boundary values are common. Keys are skewed: one visitor, one item and one
transaction each account for about a third of the rows.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.tables import at, write_table

VISITOR_IDS = [-5, 0, *range(1, 30), 2**33, 2**53 + 1, 2**63 - 1]
ITEM_IDS = [-2, 0, *range(1, 130), 2**40]
EVENT_TYPE_CHOICES = (
    ["view"] * 5 + ["addtocart"] * 3 + ["transaction"] * 4 + ["View", "view ", "", None]
)
EDGE_CASE_TIMES = [
    None,
    datetime(1970, 1, 21, 3, 45),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 9, 2, 30),
]
CSV_HEADER = "timestamp,visitorid,event,itemid,transactionid"


def write_edge_case_dataset(data_dir, seed=7):
    """Write all input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    events = _generate_events(rng, 2500)
    incoming_events = [
        event
        for event in events[-300:] + _generate_events(rng, 300)
        if event[0] is not None
    ]
    write_table(data_dir, "raw_events", events)
    write_table(data_dir, "event_log_lines", _generate_log_lines(rng, incoming_events))
    write_table(data_dir, "topic_messages", _generate_messages(rng, incoming_events))
    write_table(data_dir, "offset_commits", _generate_offset_commits(rng))
    write_table(
        data_dir,
        "visitor_factors",
        _factors(rng, [*VISITOR_IDS[:24], *VISITOR_IDS[-2:], 999]),
    )
    write_table(
        data_dir, "item_factors", _factors(rng, [*ITEM_IDS[:40], ITEM_IDS[-1], 999])
    )
    write_table(data_dir, "api_requests", _generate_requests(rng))
    write_table(data_dir, "cached_responses", _cache(rng))
    write_table(data_dir, "training_runs", _generate_training_runs(rng))
    return str(data_dir)


def _choose_skewed_id(rng, ids, hot_key):
    return hot_key if rng.random() < 1 / 3 else rng.choice([*ids, None])


def _generate_events(rng, count):
    events = []
    for _ in range(count):
        event_time = at(
            days=rng.choice([-20, -8, -7, -6, -1, 0, 0, 1]),
            minutes=30 * rng.randrange(30),
        )
        event_time += timedelta(milliseconds=rng.choice([0, 0, 0, 1, 250]))
        n_excluded_ids = 0 if event_time > at(hours=12) else 4
        event = (
            rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.02 else event_time,
            _choose_skewed_id(rng, VISITOR_IDS[n_excluded_ids:], 7),
            rng.choice(EVENT_TYPE_CHOICES),
            _choose_skewed_id(rng, ITEM_IDS[n_excluded_ids:], 7),
            _choose_skewed_id(rng, range(40), 3),
        )
        events += [event] * rng.choice([1] * 9 + [3])
    return events


def _to_epoch_millis(timestamp):
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def _generate_log_lines(rng, events):
    line_formats = ["{},{},{},{},{}"] * 8 + [
        '"{}","{}","{}","{}","{}"',
        "{}, {} ,{}, {},{}",
        '{},{},{},{},{},"surplus, quoted"',
        "{},{},{},{}",
        "{},{}.0,{},{},{}",
        "{},{},{},{}_000,{}",
        "{};{};{};{};{}",
        "{}000000,{},{},{},{}",
        "{},{},{},{}, ",
        "{},{}",
        CSV_HEADER,
        "",
    ]
    lines = [
        rng.choice(line_formats).format(
            _to_epoch_millis(event_time), *("" if f is None else f for f in fields)
        )
        for event_time, *fields in events
    ]
    return [
        (f"export-{file_no}.csv", line_no, line)
        for file_no in range(3)
        for line_no, line in enumerate([CSV_HEADER, *lines[file_no::3]], start=1)
    ]


def _generate_payload(rng, event):
    event_time, visitor_id, event_type, item_id, transaction_id = event
    timestamp_variants = [event_time.isoformat()] * 6 + [
        event_time.isoformat(" "),
        f"{event_time.isoformat()}Z",
        f"{(event_time - timedelta(minutes=210)).isoformat()}-03:30",
        event_time.date().isoformat(),
        _to_epoch_millis(event_time),
        str(_to_epoch_millis(event_time) // 1000),
        "2025-02-30T10:00:00",
        None,
    ]
    body = {
        "context": {"item_id": 1},
        "timestamp": rng.choice(timestamp_variants),
        "visitor_id": rng.choice(
            [visitor_id] * 9 + [f" {visitor_id} ", f"{visitor_id}.0", True, 1.5]
        ),
        "event_type": event_type,
        rng.choice(["item_id"] * 30 + ["Item_Id"]): rng.choice(
            [item_id] * 9 + [2.0, [item_id], 2**64]
        ),
        "transaction_id": rng.choice([transaction_id] * 12 + ["", "pending"]),
    }
    payload = json.dumps(body, indent=rng.choice([None, None, 1]))
    malformed_payloads = [
        None,
        "",
        "null",
        f"[{payload}]",
        payload[:-9],
        payload + "}",
        str(body),
    ]
    return rng.choice([payload] * 40 + malformed_payloads)


def _generate_messages(rng, events):
    return [
        (
            _choose_skewed_id(rng, range(4), 0) or 0,
            2 * index,
            at(minutes=index),
            _generate_payload(rng, event),
        )
        for index, event in enumerate(events)
    ]


def _generate_offset_commits(rng):
    consumer_groups = ["event_processor_v1", "Event_Processor_V1", "audit_reader"]
    commits = [
        (
            rng.choice(consumer_groups),
            rng.choice([0, 1, 2, 9]),
            rng.randrange(1500),
            at(hours=hour % 3),
        )
        for hour in range(60)
    ]
    return commits + commits[:5]


def _factors(rng, ids):
    """Generate factor vectors from a small set of values, so many are equal, parallel or zero."""
    codes = rng.sample(range(2 * len(ids)), len(ids))
    scales = [rng.choice([0.0, 0.5, 0.5, 1.0, 1.0, 1.0, 2.0, 2.0]) for _ in ids]
    vectors = [
        [scale * rng.choice([-1, 0, 1, 2]) for _ in range(3)] for scale in scales
    ]
    return list(zip(ids, codes, vectors))


def _generate_requests(rng):
    endpoints = (
        ["recommendations"] * 6 + ["similar"] * 4 + ["health", "Similar", "similar "]
    )
    result_limits = [None] * 6 + [10, 3, 3, 1, 0, -1, 1000, 2**31 - 1]
    return [
        (
            request_id,
            at(minutes=15 * rng.randrange(32)),
            rng.choice(endpoints),
            _choose_skewed_id(rng, VISITOR_IDS, 7),
            _choose_skewed_id(rng, ITEM_IDS[:50], 7),
            rng.choice(result_limits),
        )
        for request_id in rng.sample(range(10_000), 500)
    ]


def _cache(rng):
    entries = {"lock:similar:1:10": "{}", "Similar:2:10": "{}", "similar:x:10": "{}"}
    endpoint_specs = [
        ("recommendations", "visitor_id", "recommendations", VISITOR_IDS),
        ("similar", "item_id", "similarities", ITEM_IDS[:50]),
    ]
    malformed_items = [
        {"item_id": "4", "score": 1},
        {"item_id": 4, "score": "1"},
        {"item_id": 4},
        None,
        3,
    ]
    for _ in range(160):
        endpoint, id_field, list_field, ids = rng.choice(endpoint_specs)
        entity_id = rng.choice(ids)
        n = rng.choice([10, 10, 3, 1, 1, 0])
        items = [
            {"item_id": rng.choice(ITEM_IDS[:9]), "score": rng.choice([1, 0.5])}
        ] * min(n, 2)
        body = {
            id_field: rng.choice([entity_id] * 9 + [77, None, "7"]),
            list_field: rng.choice(
                [items] * 8 + [[], None, {}, [*items, rng.choice(malformed_items)]]
            ),
        }
        payload = json.dumps(body)
        entries[f"{endpoint}:{entity_id}:{n}"] = rng.choice(
            [payload] * 15 + [payload[:-3], "[]"]
        )
    return [
        (key, payload, at(minutes=-15 * rng.randrange(-1, 6)))
        for key, payload in entries.items()
    ]


def _generate_training_runs(rng):
    precisions = [None, math.nan, math.inf, 0.0, 0.0, -0.1, 0.1, 0.1, 0.3]
    return [
        (
            f"{rng.choice('aBé')}{run_no}",
            rng.randrange(25),
            at(hours=rng.randrange(2)),
            rng.choice([50, 100, None]),
            rng.choice([0.01, 0.05, 0.1, None]),
            rng.choice([20, 30, 50]),
            rng.choice(precisions),
        )
        for run_no in range(80)
    ]
