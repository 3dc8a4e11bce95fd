"""Parse and validate events from CSV lines, topic messages and stored rows; encode events as messages.

Validation keeps invalid rows and adds ``reason``, which is null for a valid event and otherwise
identifies the first invalid field. An invalid row never fails a job; use ``select_valid_events``
and ``rejected`` to separate valid from invalid rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import parsing
from shelfrank.functions.feedback import EVENT_TYPES
from shelfrank.functions.times import format_iso_timestamp
from shelfrank.schemas import CSV_FIELDS, EVENT_COLUMNS, MESSAGE_FIELDS

LINE_REJECT_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"
MESSAGE_REJECT_SCHEMA = (
    "partition_no bigint, offset_no bigint, reason string, payload string"
)

# The canonical message format, as written by encode_messages.
_CANONICAL_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
_CANONICAL_ID_PATTERN = "-?(?:0|[1-9][0-9]*)"
_CANONICAL_MESSAGE_PATTERN = (
    rf'\A\{{"timestamp":"{_CANONICAL_TIME_PATTERN}","visitor_id":{_CANONICAL_ID_PATTERN},"event_type":"[a-z]+",'
    rf'"item_id":{_CANONICAL_ID_PATTERN},"transaction_id":(?:null|{_CANONICAL_ID_PATTERN})\}}\z'
)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV records into the event columns and ``reason``, skipping the header and empty lines.

    Fields are read in CSV_FIELDS order unless the line's ``places`` column overrides their positions.
    Only invalid records keep their ``line_text``.
    """
    records, positions = lines.filter("line_no > 1 AND line_text != ''"), list(
        range(len(CSV_FIELDS))
    )
    if "places" in lines.columns:
        positions = [
            F.coalesce(F.get("places", index), F.lit(index)).cast("int")
            for index in positions
        ]
    records = parsing.with_pushdown_barrier(
        records, cells=parsing.split_csv_line(F.col("line_text"))
    )
    fields = {
        name: parsing.unquote_csv_field(F.get("cells", pos))
        for name, pos in zip(CSV_FIELDS, positions)
    }
    typed = parsing.with_pushdown_barrier(
        records,
        event_time=parsing.timestamp_from_millis(
            parsing.parse_integer(fields["timestamp"])
        ),
        visitor_id=parsing.parse_integer(fields["visitorid"]),
        event_type=fields["event"],
        item_id=parsing.parse_integer(fields["itemid"]),
        transaction_id=parsing.parse_integer(fields["transactionid"]),
        names_order=fields["transactionid"] != "",
    )
    validated = typed.select(
        *lines.columns, *EVENT_COLUMNS, _rejection_reason(F.col("names_order"))
    )
    return validated.withColumn(
        "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode batch or streaming messages, adding the event columns and ``reason``.

    Nearly all payloads are in the canonical format written by ``encode_messages``. These take a
    fast path that extracts fields by substring, which is many times faster than JSON parsing.
    """
    payload = F.col("payload")
    is_canonical = F.col("is_plain")
    body = F.col("body")

    def extract_field_text(name: str) -> Column:
        return F.when(is_canonical, _extract_canonical_field(name)).otherwise(
            parsing.variant_to_string(body[name])
        )

    def parse_field(
        name: str, data_type: str, strict_parser: Callable[[Column], Column]
    ) -> Column:
        text = F.col(f"{name}_text")
        return F.when(is_canonical, text.try_cast(data_type)).otherwise(
            strict_parser(text)
        )

    flagged = messages.withColumn("is_plain", payload.rlike(_CANONICAL_MESSAGE_PATTERN))
    parsed = parsing.with_parsed_json(
        flagged, "body", F.when(~is_canonical, payload), MESSAGE_FIELDS
    )
    raw_fields = parsed.select(
        *flagged.columns,
        (is_canonical | body.isNotNull()).alias("is_object"),
        *(extract_field_text(name).alias(f"{name}_text") for name in MESSAGE_FIELDS),
    )
    typed = parsing.with_pushdown_barrier(
        raw_fields,
        event_time=parse_field("timestamp", "timestamp_ntz", parsing.flexible_time),
        visitor_id=parse_field("visitor_id", "bigint", parsing.whole_number),
        event_type=F.col("event_type_text"),
        item_id=parse_field("item_id", "bigint", parsing.whole_number),
        transaction_id=parse_field("transaction_id", "bigint", parsing.whole_number),
    )
    field_error = _rejection_reason(F.isnotnull("transaction_id_text"))
    reason = F.when(F.col("is_object"), field_error).otherwise("malformed_json")
    return typed.select(*messages.columns, *EVENT_COLUMNS, reason.alias("reason"))


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``reason`` to rows that already have the event columns."""
    return events.select("*", _rejection_reason(F.lit(False)))


def select_valid_events(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid rows, with ``passthrough_cols`` followed by the event columns."""
    return validated.filter("reason IS NULL").select(*passthrough_cols, *EVENT_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid rows."""
    return validated.filter("reason IS NOT NULL")


def select_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid CSV records with the columns of LINE_REJECT_SCHEMA."""
    return rejected(validated).select("file_name", "line_no", "reason", "line_text")


def select_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the invalid messages with the columns of MESSAGE_REJECT_SCHEMA."""
    return rejected(validated).select("partition_no", "offset_no", "reason", "payload")


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event as a compact JSON ``payload``, writing a null transaction_id explicitly."""
    message = F.struct(
        format_iso_timestamp(F.col("event_time")).alias("timestamp"),
        *MESSAGE_FIELDS[1:],
    )
    return events.select(
        F.to_json(message, {"ignoreNullFields": "false"}).alias("payload")
    )


def _extract_canonical_field(name: str) -> Column:
    """Extract a field's text from a payload that matches _CANONICAL_MESSAGE_PATTERN."""

    def substring_between(prefix: str, suffix: str) -> Column:
        return F.substring_index(F.substring_index("payload", prefix, -1), suffix, 1)

    if name in ("timestamp", "event_type"):
        return substring_between(f'"{name}":"', '"')
    if name == "transaction_id":
        return F.when(~F.col("payload").endswith("null}"), substring_between(":", "}"))
    return substring_between(f'"{name}":', ",")


def _rejection_reason(has_raw_transaction_id: Column) -> Column:
    has_valid_type = F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))
    return (
        F.when(F.isnull("event_time"), "bad_timestamp")
        .when(F.isnull("visitor_id"), "bad_visitor_id")
        .when(~has_valid_type, "bad_event_type")
        .when(F.isnull("item_id"), "bad_item_id")
        .when(has_raw_transaction_id & F.isnull("transaction_id"), "bad_transaction_id")
        .alias("reason")
    )
