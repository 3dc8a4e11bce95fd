"""DuckDB reference queries for the jobs in ``merchandising``."""

from shelfrank.plans.shared_sql import INTERACTIONS_CTE, SCORE_EXPR

ITEM_CONVERSION_FUNNEL = f"""
WITH {INTERACTIONS_CTE},
viewed AS (
    SELECT visitor_id, item_id, min(event_time) AS viewed_at FROM interactions
    WHERE event_type = 'view' GROUP BY ALL
),
carted AS (
    SELECT visitor_id, item_id, min(event_time) AS carted_at
    FROM interactions JOIN viewed USING (visitor_id, item_id)
    WHERE event_type = 'addtocart' AND event_time >= viewed_at GROUP BY ALL
),
bought AS (
    SELECT visitor_id, item_id, min(event_time) AS bought_at
    FROM interactions JOIN carted USING (visitor_id, item_id)
    WHERE event_type = 'transaction' AND event_time >= carted_at GROUP BY ALL
)
SELECT item_id, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
    buyers / viewers AS funnel_rate
FROM viewed LEFT JOIN carted USING (visitor_id, item_id)
LEFT JOIN bought USING (visitor_id, item_id) GROUP BY item_id"""

DAILY_TOP_ITEMS = f"""
WITH {INTERACTIONS_CTE},
days AS (
    SELECT event_time::DATE AS event_date, item_id, {SCORE_EXPR} AS score,
        count(DISTINCT visitor_id) AS visitor_count
    FROM interactions GROUP BY ALL
)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY score DESC, item_id))::INT AS item_rank,
    item_id, score, visitor_count
FROM days WHERE score > 0 QUALIFY item_rank <= 10"""

ITEMS_BOUGHT_TOGETHER = """
WITH order_lines AS (
    SELECT DISTINCT transaction_id, item_id FROM raw_events
    WHERE event_type = 'transaction' AND item_id IS NOT NULL AND transaction_id IS NOT NULL
),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_orders
    FROM order_lines a JOIN order_lines b USING (transaction_id)
    WHERE a.item_id != b.item_id GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY shared_orders DESC, other_item_id))::INT
        AS item_rank,
    other_item_id, shared_orders, shared_orders / order_count AS order_share
FROM pairs JOIN (SELECT item_id, count(*) AS order_count FROM order_lines GROUP BY ALL)
    USING (item_id)
QUALIFY item_rank <= 10"""
