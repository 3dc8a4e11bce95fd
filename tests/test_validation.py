"""Tests for validating CSV records and JSON messages. Inputs are synthetic, many malformed."""

import json
from datetime import datetime

import pytest

from shelfrank.operators.validation import (
    select_valid_events,
    decode_messages,
    encode_messages,
    parse_log_lines,
)
from shelfrank.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from tests.tables import assert_same_rows, collect_rows

MORNING = datetime(2025, 1, 6, 8, 30)
VALID_FIELDS = {
    "timestamp": '"2025-01-06T08:30:00"',
    "visitor_id": "7",
    "event_type": '"view"',
    "item_id": "9",
}


def payload(**overrides):
    """Build a message, overriding default fields with raw JSON values. None omits a field."""
    fields = {**VALID_FIELDS, **overrides}.items()
    return (
        "{"
        + ",".join(f'"{name}":{text}' for name, text in fields if text is not None)
        + "}"
    )


def event(**overrides):
    fields = dict(zip(EVENT_COLUMNS, (MORNING, 7, "view", 9, None)))
    return tuple({**fields, **overrides}.values())


MESSAGE_CASES = {
    payload(): event(),
    payload(extra='{"item_id":1,"a":1,"a":2}'): event(),
    f" \n{payload()}\n": event(),
    payload(visitor_id='" +7 "'): event(),
    payload(visitor_id='"7.00"'): event(),
    payload(visitor_id="9007199254740993.0"): event(visitor_id=2**53 + 1),
    payload(visitor_id="-9223372036854775808"): event(visitor_id=-(2**63)),
    payload(visitor_id="1e10"): event(visitor_id=10**10),
    payload(visitor_id="9007199254740993e0"): event(visitor_id=2**53 + 1),
    payload(visitor_id="-700E-2", extra='"1e5\\" 2e5"'): event(visitor_id=-7),
    payload(visitor_id="0e0"): event(visitor_id=0),
    payload(visitor_id="7." + "0" * 50): event(),
    payload(timestamp="1.7361522e9"): event(),
    payload(timestamp="1736152200." + "0" * 40 + "1"): event(),
    payload(transaction_id="null"): event(),
    payload(transaction_id='"0"'): event(transaction_id=0),
    payload(timestamp='"2025-01-06 08:30"'): event(),
    payload(timestamp='"2025-01-06T14:00:00+05:30"'): event(),
    payload(timestamp='"2025-01-06T05:00:00-0330"'): event(),
    payload(timestamp='"2025-01-06T07:30:00-01"'): event(),
    payload(timestamp='"2025-01-06T08:30:00Z"'): event(),
    payload(timestamp='"2025-01-06"'): event(event_time=datetime(2025, 1, 6)),
    payload(timestamp='"2025-03-09T02:30:00"'): event(
        event_time=datetime(2025, 3, 9, 2, 30)
    ),
    payload(timestamp="1736152200"): event(),
    payload(timestamp='"1736152200000"'): event(),
    payload(timestamp="1736152200.25"): event(
        event_time=MORNING.replace(microsecond=250_000)
    ),
    payload(timestamp="20000000000"): event(
        event_time=datetime(2603, 10, 11, 11, 33, 20)
    ),
    payload(timestamp="20000001000"): event(
        event_time=datetime(1970, 8, 20, 11, 33, 21)
    ),
    None: "malformed_json",
    "": "malformed_json",
    "null": "malformed_json",
    "7": "malformed_json",
    "not json": "malformed_json",
    f"[{payload()}]": "malformed_json",
    f"{payload()} trailing": "malformed_json",
    f"{payload()},{payload()}": "malformed_json",
    f"{payload()}]": "malformed_json",
    payload() + ',{"_end_of_text":1}] junk': "malformed_json",
    payload() + ',{"_end_of_text":0e0}] junk': "malformed_json",
    payload(visitor_id="07e0"): "malformed_json",
    payload(visitor_id="7e"): "malformed_json",
    payload()[:-1]: "malformed_json",
    payload().replace('"', "'"): "malformed_json",
    payload(extra="NaN"): "malformed_json",
    payload(visitor_id="007"): "malformed_json",
    "{}": "bad_timestamp",
    payload(timestamp='"soon"', visitor_id=None): "bad_timestamp",
    payload(timestamp='"2025-02-30T00:00:00"'): "bad_timestamp",
    payload(timestamp='"2025-01-06T24:00:00"'): "bad_timestamp",
    payload(timestamp='"2025-1-6"'): "bad_timestamp",
    payload(timestamp='"0000-01-01"'): "bad_timestamp",
    payload(timestamp="9" * 16): "bad_timestamp",
    payload(timestamp="9" * 45): "bad_timestamp",
    payload(timestamp="true"): "bad_timestamp",
    payload(visitor_id="1.0000000000000000001"): "bad_visitor_id",
    payload(visitor_id="9223372036854775808"): "bad_visitor_id",
    payload(visitor_id="1e-400"): "bad_visitor_id",
    payload(visitor_id="1e-999999999"): "bad_visitor_id",
    payload(visitor_id="1e19"): "bad_visitor_id",
    payload(visitor_id="7." + "0" * 40 + "1"): "bad_visitor_id",
    payload(visitor_id="6." + "9" * 40): "bad_visitor_id",
    payload(visitor_id='[0e0,"7"]'): "bad_visitor_id",
    payload(visitor_id="true"): "bad_visitor_id",
    payload(visitor_id='"1_000"'): "bad_visitor_id",
    payload(visitor_id='"1E3"'): "bad_visitor_id",
    payload(visitor_id='"7\\n"'): "bad_visitor_id",
    payload(visitor_id=None, Visitor_Id="7"): "bad_visitor_id",
    payload(event_type='"View"'): "bad_event_type",
    payload(event_type='"view "'): "bad_event_type",
    payload(event_type='["view"]'): "bad_event_type",
    payload(item_id="[9]"): "bad_item_id",
    payload(item_id=None, context='{"item_id":9}'): "bad_item_id",
    payload(transaction_id='""'): "bad_transaction_id",
    payload(transaction_id='"null"'): "bad_transaction_id",
    payload(transaction_id="{}"): "bad_transaction_id",
}

CSV_LINE_CASES = {
    "1736152200000,7,view,9,": event(),
    "1736152200000,7,view,9": event(),
    '"1736152200000","7","view","9",""': event(),
    ' 1736152200000 , +7 ,view,009,,"surplus, quoted"': event(),
    "1736152200000,7,view,9," + "," * 200_000: event(),
    '"1736152200000",7,view,9,' + ',"a,""b"' * 200_000: event(),
    "1736152200000,-7,view,9,3": event(visitor_id=-7, transaction_id=3),
    "-62135596800000,7,view,9,": event(event_time=datetime.min),
    "253402300799999,7,view,9,": event(
        event_time=datetime.max.replace(microsecond=999_000)
    ),
    "253402300800000,7,view,9,": "bad_timestamp",
    "9223372036854775807,7,view,9,": "bad_timestamp",
    "timestamp,visitorid,event,itemid,transactionid": "bad_timestamp",
    "1736152200000;7;view;9;": "bad_timestamp",
    "   ": "bad_timestamp",
    "1736152200000,7.0,view,9,": "bad_visitor_id",
    "1736152200000,\t7,view,9,": "bad_visitor_id",
    "1736152200000,7": "bad_event_type",
    "1736152200000,7, view,9,": "bad_event_type",
    '1736152200000,7,view,"9,5",': "bad_item_id",
    "1736152200000,7,view,9, ": "bad_transaction_id",
    "1736152200000,7,view,9,NULL": "bad_transaction_id",
}


def add_null_transaction_id(text):
    """Append a null transaction_id as the last field, matching the publisher's format."""
    return f'{text[:-1]},"transaction_id":null}}'


MESSAGE_CASES |= {
    add_null_transaction_id(text): expected
    for text, expected in MESSAGE_CASES.items()
    if expected != "malformed_json"
    and text.startswith('{"')
    and "transaction_id" not in text
}
MESSAGE_CASES |= {
    payload(transaction_id="-12"): event(transaction_id=-12),
    payload(transaction_id="9223372036854775808"): "bad_transaction_id",
    payload(event_type='"click"', transaction_id="1"): "bad_event_type",
    payload(timestamp='"0000-01-01T00:00:00"', transaction_id="1"): "bad_timestamp",
    payload(visitor_id="007", transaction_id="1"): "malformed_json",
    payload(transaction_id="1") + "}": "malformed_json",
}


def collect_validation_results(validated_df, text_column):
    rows = collect_rows(validated_df.select(text_column, "reason", *EVENT_COLUMNS))
    return {text: reason or tuple(fields) for text, reason, *fields in rows}


@pytest.fixture(scope="module")
def message_verdicts(spark):
    messages = spark.createDataFrame(
        [(text,) for text in MESSAGE_CASES], "payload string"
    )
    return collect_validation_results(decode_messages(messages), "payload")


@pytest.fixture(scope="module")
def line_verdicts(spark):
    numbered_lines = list(enumerate(["1,2,view,3,", "", *CSV_LINE_CASES], start=1))
    lines = spark.createDataFrame(numbered_lines, "line_no bigint, line_text string")
    return collect_validation_results(
        parse_log_lines(lines.withColumn("text", lines.line_text)), "text"
    )


@pytest.mark.parametrize("text", MESSAGE_CASES)
def test_validates_json_message(message_verdicts, text):
    assert message_verdicts[text] == MESSAGE_CASES[text]


@pytest.mark.parametrize("text", CSV_LINE_CASES, ids=lambda text: text[:50])
def test_validates_csv_record(line_verdicts, text):
    assert line_verdicts[text] == CSV_LINE_CASES[text]


def test_skips_header_and_empty_lines(line_verdicts):
    assert line_verdicts.keys() == CSV_LINE_CASES.keys()


def test_encode_decode_round_trip_preserves_events(spark):
    times = [
        MORNING,
        MORNING.replace(microsecond=250_000),
        datetime(1, 1, 2),
        datetime(9999, 1, 1),
    ]
    events = [
        (time, 2**63 - 1, "transaction", -(2**53) - 1, 5) for time in times
    ] + [event()]

    payloads = encode_messages(spark.createDataFrame(events, EVENT_SCHEMA))

    assert_same_rows(select_valid_events(decode_messages(payloads)), events)
    assert {json.loads(text)["timestamp"] for (text,) in collect_rows(payloads)} == {
        time.isoformat() for time in times
    }
