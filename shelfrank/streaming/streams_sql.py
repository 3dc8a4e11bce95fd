"""DuckDB SQL for the final output of each streaming job, once all input has been processed."""

from shelfrank.plans.shared_sql import (
    REQUESTS_CTE,
    CONVERSION_RATE_EXPR,
    EVENT_FIELDS,
    INTERACTIONS_CTE,
    COMMITTED_OFFSETS_CTE,
    SCORE_EXPR,
    SUBJECT_RANKS_CTE,
    TOPIC_EVENTS_CTE,
    EVENT_COUNT_AGGREGATES,
)

CONSUME_EVENT_TOPIC = f"""
WITH {TOPIC_EVENTS_CTE} SELECT partition_no, offset_no, {EVENT_FIELDS} FROM topic_events"""

RESUME_CONSUMER_GROUP = f"""
WITH {TOPIC_EVENTS_CTE}, {COMMITTED_OFFSETS_CTE}
SELECT {EVENT_FIELDS} FROM raw_events
UNION ALL
SELECT {EVENT_FIELDS} FROM topic_events LEFT JOIN consumer_positions USING (partition_no)
WHERE committed_offset IS NULL OR offset_no >= committed_offset"""

STREAM_DISTINCT_EVENTS = (
    f"WITH {TOPIC_EVENTS_CTE} SELECT DISTINCT {EVENT_FIELDS} FROM topic_events"
)

STREAM_INGEST_COUNTERS = f"""
WITH {TOPIC_EVENTS_CTE},
hours AS (
    SELECT partition_no, date_trunc('hour', received_at) AS hour_start, count(*) AS processed,
        count(*) FILTER (reason IS NULL) AS saved, count(reason) AS rejected
    FROM messages GROUP BY ALL
)
SELECT *, (sum(saved) OVER (PARTITION BY partition_no ORDER BY hour_start))::BIGINT AS saved_so_far
FROM hours"""

STREAM_ITEM_FEATURES = f"""
WITH {TOPIC_EVENTS_CTE}
SELECT item_id, {EVENT_COUNT_AGGREGATES},
    count(DISTINCT visitor_id) AS unique_visitors_interacted, {CONVERSION_RATE_EXPR}
FROM topic_events GROUP BY item_id"""

STREAM_PAIR_SCORES = f"""
SELECT visitor_id, item_id, {SCORE_EXPR} AS score, count(*) AS event_count,
    max(event_time) AS last_event_time
FROM raw_events WHERE visitor_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL"""

STREAM_ITEM_ACTIVITY_WINDOWS = f"""
SELECT item_id, time_bucket(INTERVAL 6 HOURS, event_time) - to_hours(6 * back) AS window_start,
    {EVENT_COUNT_AGGREGATES}, {SCORE_EXPR} AS score
FROM raw_events, range(4) AS steps(back)
WHERE item_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

STREAM_VISIT_FEATURES = f"""
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time) AS gap
    FROM raw_events WHERE visitor_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
        OVER (PARTITION BY visitor_id ORDER BY event_time) AS visit_no
    FROM gaps
)
SELECT visitor_id, min(event_time) AS visit_start, max(event_time) AS visit_end, {EVENT_COUNT_AGGREGATES},
    count(DISTINCT item_id) AS unique_items_interacted
FROM numbered GROUP BY visitor_id, visit_no"""

STREAM_CART_CONVERSIONS = f"""
WITH {INTERACTIONS_CTE}
SELECT c.visitor_id, c.item_id, c.event_time AS carted_at, min(p.event_time) AS bought_at
FROM interactions c LEFT JOIN interactions p
    ON p.visitor_id = c.visitor_id AND p.item_id = c.item_id AND p.event_type = 'transaction'
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOURS
WHERE c.event_type = 'addtocart' GROUP BY ALL"""

STREAM_REQUEST_ANSWERS = f"""
WITH {REQUESTS_CTE}, {SUBJECT_RANKS_CTE}
SELECT request_id, item_rank, item_id, score
FROM calls JOIN subject_ranks USING (endpoint, subject_id) WHERE item_rank <= list_length"""
