"""DuckDB reference queries for the exact jobs in ``event_store``."""

from shelfrank.plans.shared_sql import (
    EVENT_FIELDS,
    REJECTION_REASON_CASES,
    LOG_EVENTS_CTE,
)

VALIDATE_STORED_EVENTS = f"""
SELECT event_time::DATE AS event_date, CASE {REJECTION_REASON_CASES} ELSE 'valid' END AS verdict,
    count(*) AS row_count, count(*) - count(DISTINCT ({EVENT_FIELDS})) AS repeated_rows
FROM raw_events GROUP BY ALL"""

ARCHIVE_EVENTS_BY_DAY = """
SELECT event_time::DATE AS event_date, count(*) AS row_count,
    count(DISTINCT visitor_id) AS visitor_count, count(DISTINCT item_id) AS item_count,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM raw_events GROUP BY ALL"""

BACKFILL_EVENT_LOG = f"""
WITH {LOG_EVENTS_CTE}
SELECT *, count(*) AS inserted_copies
FROM (SELECT * FROM log_events EXCEPT ALL SELECT {EVENT_FIELDS} FROM raw_events) GROUP BY ALL"""
