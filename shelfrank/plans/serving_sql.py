"""DuckDB reference queries for the jobs in ``serving``."""

from shelfrank.plans.shared_sql import REQUESTS_CTE, DOT_RANKS_CTE, SUBJECT_RANKS_CTE


def _responses(
    endpoint: str, id_column: str, unknown_status: str, list_column: str
) -> str:
    return f"""
    WITH {REQUESTS_CTE}, {SUBJECT_RANKS_CTE},
    lists AS (
        SELECT request_id, list({{'item_id': item_id, 'score': score}} ORDER BY item_rank) AS answer
        FROM calls JOIN subject_ranks USING (endpoint, subject_id)
        WHERE item_rank <= list_length GROUP BY request_id
    )
    SELECT request_id, subject_id AS {id_column}, list_length AS n,
        CASE WHEN NOT is_valid THEN 'invalid' WHEN is_known THEN 'ok' ELSE '{unknown_status}' END
            AS status,
        coalesce(answer, []) AS {list_column}
    FROM calls LEFT JOIN lists USING (request_id) WHERE endpoint = '{endpoint}'"""


ANSWER_RECOMMENDATION_REQUESTS = _responses(
    "recommendations", "visitor_id", "unknown", "recommendations"
)

ANSWER_SIMILAR_ITEM_REQUESTS = _responses(
    "similar", "item_id", "not_found", "similarities"
)

ANSWER_HEALTH_REQUESTS = """
SELECT request_id, 'ok' AS status, true AS model_loaded FROM api_requests
WHERE endpoint = 'health'"""

REQUEST_OUTCOMES_BY_HOUR = f"""
WITH {REQUESTS_CTE}
SELECT endpoint, date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count,
    count(*) FILTER (is_valid AND is_known) AS answered_count,
    count(*) FILTER (is_valid AND NOT is_known) AS unknown_count,
    count(*) FILTER (NOT is_valid) AS invalid_count,
    count(DISTINCT subject_id) FILTER (is_valid AND NOT is_known) AS unknown_ids
FROM calls GROUP BY ALL"""

RECOMMENDATION_FOLLOW_UP = f"""
WITH {REQUESTS_CTE}, {DOT_RANKS_CTE}
SELECT request_id, r.visitor_id, count(DISTINCT r.item_id) AS listed_items,
    count(DISTINCT e.item_id) FILTER (event_type = 'view') AS viewed_items,
    count(DISTINCT e.item_id) FILTER (event_type = 'addtocart') AS carted_items,
    count(DISTINCT e.item_id) FILTER (event_type = 'transaction') AS bought_items
FROM calls JOIN dot_ranks r ON r.visitor_id = subject_id AND item_rank <= list_length
LEFT JOIN raw_events e ON e.visitor_id = r.visitor_id AND e.item_id = r.item_id
    AND event_time > requested_at AND event_time <= requested_at + INTERVAL 24 HOURS
WHERE endpoint = 'recommendations' GROUP BY ALL"""
