"""DuckDB reference queries for the exact jobs in ``features``."""

from shelfrank.plans.shared_sql import (
    CONVERSION_RATE_EXPR,
    INTERACTIONS_CTE,
    EVENT_COUNT_AGGREGATES,
    entity_features_sql,
)

BUILD_FEATURE_TABLES = entity_features_sql("raw_events")

DATABASE_FEATURE_REFRESH = f"""
SELECT visitor_id, {EVENT_COUNT_AGGREGATES}, count(DISTINCT item_id) AS unique_items_interacted, {CONVERSION_RATE_EXPR}
FROM raw_events GROUP BY visitor_id"""

_CHANGE_TYPE_EXPR = """CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
    ELSE 'unchanged' END AS change_kind"""

REFRESH_FEATURES_INCREMENTALLY = f"""
WITH aged AS (
    SELECT *, coalesce(event_time::DATE >= max(event_time::DATE) OVER () - 6, false) AS is_new
    FROM raw_events
) {entity_features_sql("aged", _CHANGE_TYPE_EXPR)}"""

ITEM_FEATURES_TRAILING_WEEK = f"""
WITH active AS (SELECT DISTINCT item_id, event_time::DATE AS event_date FROM raw_events)
SELECT item_id, event_date, {EVENT_COUNT_AGGREGATES},
    count(DISTINCT visitor_id) AS unique_visitors_interacted, {CONVERSION_RATE_EXPR}
FROM active JOIN raw_events USING (item_id)
WHERE event_time::DATE BETWEEN event_date - 6 AND event_date
GROUP BY item_id, event_date"""


def _history(entity: str, partner: str) -> str:
    return f"""
    SELECT p.*, count(*) FILTER (event_type = 'view') AS {entity}_views,
        count(*) FILTER (event_type = 'addtocart') AS {entity}_addtocarts,
        count(*) FILTER (event_type = 'transaction') AS {entity}_transactions,
        count(DISTINCT e.{partner}_id) AS {entity}_unique_{partner}s
    FROM purchases p LEFT JOIN interactions e
        ON e.{entity}_id = p.{entity}_id AND e.event_time < p.event_time
    GROUP BY ALL"""


FEATURES_BEFORE_PURCHASE = f"""
WITH {INTERACTIONS_CTE},
purchases AS (
    SELECT DISTINCT visitor_id, item_id, event_time FROM interactions
    WHERE event_type = 'transaction'
)
SELECT * FROM ({_history("visitor", "item")})
JOIN ({_history("item", "visitor")}) USING (visitor_id, item_id, event_time)"""
