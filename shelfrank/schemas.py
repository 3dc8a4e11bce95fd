"""Input table schemas and the visitor and item entity definitions."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

EVENT_COLUMNS = ["event_time", "visitor_id", "event_type", "item_id", "transaction_id"]
PAIR_KEY = ["visitor_id", "item_id"]

# Fields of CSV records and messages, in serialization order.
CSV_FIELDS = ("timestamp", "visitorid", "event", "itemid", "transactionid")
MESSAGE_FIELDS = ("timestamp", "visitor_id", "event_type", "item_id", "transaction_id")

EVENT_SCHEMA = (
    "event_time timestamp_ntz, visitor_id bigint, event_type string, item_id bigint, "
    "transaction_id bigint"
)
MESSAGE_SCHEMA = (
    "partition_no bigint, offset_no bigint, received_at timestamp_ntz, payload string"
)
PAIR_SCORE_SCHEMA = "visitor_id bigint, item_id bigint, score bigint"

TABLE_SCHEMAS = {
    "raw_events": EVENT_SCHEMA,
    "event_log_lines": "file_name string, line_no bigint, line_text string",
    "topic_messages": MESSAGE_SCHEMA,
    "offset_commits": (
        "group_name string, partition_no bigint, next_offset bigint, committed_at timestamp_ntz"
    ),
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, visitor_id bigint, "
        "item_id bigint, n int"
    ),
    "train_data": PAIR_SCORE_SCHEMA,
    "test_data": PAIR_SCORE_SCHEMA,
    "cached_responses": "cache_key string, response_json string, stored_at timestamp_ntz",
    "training_runs": (
        "run_id string, sweep_id bigint, started_at timestamp_ntz, factors int, "
        "regularization double, iterations int, precision_10 double"
    ),
}


@dataclass(frozen=True)
class Entity:
    """Column and table names for an entity type (visitor or item)."""

    name: str
    id: str
    code: str
    partner_id: str
    unique_partners: str
    feature_table: str
    factor_table: str


VISITOR = Entity(
    name="visitor",
    id="visitor_id",
    code="visitor_code",
    partner_id="item_id",
    unique_partners="unique_items_interacted",
    feature_table="user_features",
    factor_table="visitor_factors",
)
ITEM = Entity(
    name="item",
    id="item_id",
    code="item_code",
    partner_id="visitor_id",
    unique_partners="unique_visitors_interacted",
    feature_table="item_features",
    factor_table="item_factors",
)
ENTITIES = (VISITOR, ITEM)


class Factors(NamedTuple):
    """A model's visitor and item factor tables, each with an id and a ``factors`` column."""

    visitors: DataFrame
    items: DataFrame
