"""DuckDB reference queries for the jobs in ``topic``."""

from shelfrank.plans.shared_sql import (
    EVENT_FIELDS,
    HAS_VALID_TYPE,
    INTERACTIONS_CTE,
    LOG_EVENTS_CTE,
    COMMITTED_OFFSETS_CTE,
    TOPIC_EVENTS_CTE,
)

_PAYLOAD_EXPR = """json_object(
    'timestamp', replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
    'visitor_id', visitor_id, 'event_type', event_type, 'item_id', item_id,
    'transaction_id', transaction_id)::VARCHAR AS payload"""

PUBLISH_EVENT_LOG = f"WITH {LOG_EVENTS_CTE} SELECT {_PAYLOAD_EXPR} FROM log_events"

EVENT_LOG_REJECTS = f"""
WITH {LOG_EVENTS_CTE}
SELECT file_name, line_no, reason, line_text FROM log_records WHERE reason IS NOT NULL"""

TOPIC_REJECTS = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT partition_no, offset_no, reason, payload FROM messages WHERE reason IS NOT NULL"""

REPLAY_STORE_TO_TOPIC = f"""
WITH {INTERACTIONS_CTE} SELECT {_PAYLOAD_EXPR} FROM interactions WHERE {HAS_VALID_TYPE}"""

RECONCILE_TOPIC_WITH_STORE = f"""
WITH {TOPIC_EVENTS_CTE}, {COMMITTED_OFFSETS_CTE},
acknowledged AS (
    SELECT {EVENT_FIELDS}, count(*) AS topic_copies
    FROM topic_events JOIN consumer_positions USING (partition_no)
    WHERE offset_no < committed_offset GROUP BY ALL
),
compared AS (
    SELECT a.*, count(s.event_time) AS stored_copies
    FROM acknowledged a LEFT JOIN raw_events s
        ON a.event_time = s.event_time AND a.visitor_id = s.visitor_id
        AND a.event_type = s.event_type AND a.item_id = s.item_id
        AND a.transaction_id IS NOT DISTINCT FROM s.transaction_id
    GROUP BY ALL
)
SELECT *, if(stored_copies < topic_copies, 'lost', 'surplus') AS finding
FROM compared WHERE topic_copies != stored_copies"""

CONSUMER_LAG = f"""
WITH {COMMITTED_OFFSETS_CTE},
views AS (
    SELECT *, committed_offset IS NULL OR offset_no >= committed_offset AS is_pending
    FROM topic_messages CROSS JOIN (SELECT DISTINCT group_name FROM offset_commits)
    LEFT JOIN positions USING (group_name, partition_no)
)
SELECT group_name, partition_no, committed_offset, max(offset_no) AS last_offset,
    count(*) FILTER (is_pending) AS pending_messages,
    min(received_at) FILTER (is_pending) AS oldest_pending_at
FROM views GROUP BY ALL"""
