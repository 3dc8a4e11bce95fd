"""DuckDB reference queries for the exact jobs in ``lists``."""

from shelfrank.plans.shared_sql import COSINE_RANKS_CTE, DOT_RANKS_CTE

TOP_ITEMS_FOR_ALL_VISITORS = (
    f"WITH {DOT_RANKS_CTE} SELECT * FROM dot_ranks WHERE item_rank <= 10"
)

TOP_UNSEEN_ITEMS = f"""
WITH {DOT_RANKS_CTE}
SELECT visitor_id,
    (row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, item_id))::INT AS item_rank,
    item_id, score
FROM dots ANTI JOIN raw_events USING (visitor_id, item_id) QUALIFY item_rank <= 10"""

SIMILAR_ITEMS_FOR_ALL = (
    f"WITH {COSINE_RANKS_CTE} SELECT * FROM cosine_ranks WHERE item_rank <= 10"
)

TOP_VISITORS_FOR_ALL_ITEMS = f"""
WITH {DOT_RANKS_CTE}, purchases AS (SELECT * FROM raw_events WHERE event_type = 'transaction')
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, visitor_id))::INT AS visitor_rank,
    visitor_id, score
FROM dots ANTI JOIN purchases USING (visitor_id, item_id) QUALIFY visitor_rank <= 10"""
