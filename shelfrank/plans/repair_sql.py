"""DuckDB reference query for the job in ``repair``."""

from shelfrank.plans.shared_sql import (
    EVENT_FIELDS,
    TOPIC_EVENTS_CTE,
    entity_features_sql,
)

REPAIR_STORE_AND_FEATURES = f"""
WITH {TOPIC_EVENTS_CTE},
offered AS MATERIALIZED (SELECT {EVENT_FIELDS} FROM topic_events),
repaired AS MATERIALIZED (
    FROM offered UNION ALL
    FROM raw_events ANTI JOIN offered ON raw_events IS NOT DISTINCT FROM offered
),
changes AS (
    SELECT *, true AS is_inserted FROM (FROM repaired EXCEPT ALL FROM raw_events)
    UNION ALL SELECT *, false FROM (FROM raw_events EXCEPT ALL FROM repaired)
),
sides(side, id, is_inserted) AS (
    SELECT 'visitor', visitor_id, is_inserted FROM changes
    UNION ALL SELECT 'item', item_id, is_inserted FROM changes
)
SELECT features.*, count(*) FILTER (is_inserted) AS inserted_rows,
    count(*) FILTER (NOT is_inserted) AS deleted_rows
FROM ({entity_features_sql("repaired")}) features
LEFT JOIN sides ON side = entity AND id IS NOT DISTINCT FROM entity_id GROUP BY ALL"""
