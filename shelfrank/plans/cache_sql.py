"""DuckDB reference queries for the jobs in ``cache``."""

from shelfrank.plans.shared_sql import REQUESTS_CTE, DOT_RANKS_CTE, SUBJECT_RANKS_CTE

_CLOCK = "TIMESTAMP '2025-07-05 12:00:00'"

_FRESH = f"""
fresh AS (SELECT * FROM cached_responses WHERE stored_at > {_CLOCK} - INTERVAL 3600 SECONDS)"""

_LISTS_OF_FRESH = """
bodies AS MATERIALIZED (
    SELECT cache_key, string_split(cache_key, ':') AS key_parts, response_json AS body FROM fresh
    WHERE regexp_full_match(cache_key, '(recommendations|similar):[+-]?[0-9]+:[+-]?[0-9]+')
        AND json_valid(response_json)
),
lists AS MATERIALIZED (
    SELECT cache_key, key_parts,
        json_extract(body, if(key_parts[1] = 'similar', '$.item_id', '$.visitor_id')) AS body_id,
        json_extract(body, if(key_parts[1] = 'similar', '$.similarities', '$.recommendations'))
            AS list_json,
        json_extract(list_json, '$[*]') AS elements
    FROM bodies
    WHERE json_type(list_json) = 'ARRAY' AND len(elements) = len([
        element FOR element IN elements
        IF json_type(element, '$.item_id') IN ('BIGINT', 'UBIGINT')
            AND json_type(element, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')])
)"""

_WELL_FORMED_LISTS = f"{_FRESH}, {_LISTS_OF_FRESH}"

_PLAYED = f"""{REQUESTS_CTE},
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY requested_at, request_id) AS turn
    FROM calls WHERE is_valid
),
played AS (
    SELECT DISTINCT cache_key, 0::BIGINT AS turn, NULL::BIGINT AS request_id,
        NULL::VARCHAR AS outcome, stored_at
    FROM turns LEFT JOIN fresh USING (cache_key)
    UNION ALL
    SELECT t.cache_key, t.turn, t.request_id,
        CASE WHEN requested_at < stored_at + INTERVAL 3600 SECONDS THEN 'hit'
            WHEN is_known THEN 'computed' ELSE 'unknown' END AS result,
        if(result = 'computed', requested_at, stored_at)
    FROM played p JOIN turns t ON t.cache_key = p.cache_key AND t.turn = p.turn + 1
)"""

SERVE_THROUGH_CACHE = f"""
WITH RECURSIVE fresh AS (FROM cached_responses), {_PLAYED}
SELECT request_id, cache_key, outcome, if(outcome = 'unknown', NULL, stored_at) AS stored_at
FROM played WHERE turn > 0"""

ANSWER_REQUESTS_THROUGH_CACHE = f"""
WITH RECURSIVE fresh AS (FROM cached_responses WHERE response_json != ''), {_PLAYED},
{_LISTS_OF_FRESH}, {SUBJECT_RANKS_CTE},
stored AS (
    SELECT cache_key, [
        {{'item_id': (element ->> 'item_id')::BIGINT, 'score': (element ->> 'score')::DOUBLE}}
        FOR element IN elements] AS stored_items
    FROM lists WHERE json_type(body_id) IN ('BIGINT', 'UBIGINT')
),
computed AS (
    SELECT cache_key, list({{'item_id': item_id, 'score': score}} ORDER BY item_rank) AS new_items
    FROM (SELECT DISTINCT cache_key, endpoint, subject_id, list_length FROM turns)
    JOIN subject_ranks USING (endpoint, subject_id)
    WHERE item_rank <= list_length GROUP BY cache_key
),
served AS (
    SELECT played.*, outcome = 'hit' AND response_json IS NOT NULL AS was_stored
    FROM played LEFT JOIN fresh USING (cache_key, stored_at) WHERE turn > 0
)
SELECT request_id, cache_key,
    CASE WHEN was_stored AND stored_items IS NULL THEN 'error'
        WHEN outcome = 'unknown' AND cache_key LIKE 'similar:%' THEN 'not_found'
        ELSE outcome END AS outcome,
    CASE WHEN was_stored THEN stored_items WHEN served.outcome != 'unknown' THEN new_items
        WHEN cache_key LIKE 'recommendations:%' THEN [] END AS items
FROM served LEFT JOIN stored USING (cache_key) LEFT JOIN computed USING (cache_key)"""

READ_FRESH_RESPONSES = f"""
WITH {_WELL_FORMED_LISTS}
SELECT cache_key, generate_subscripts(elements, 1)::INT AS item_rank,
    try_cast(body_id AS BIGINT) AS subject_id,
    (unnest(elements) ->> 'item_id')::BIGINT AS item_id,
    (unnest(elements) ->> 'score')::DOUBLE AS score
FROM lists WHERE json_type(body_id) IN ('BIGINT', 'UBIGINT')"""

REFRESH_RESPONSE_CACHE = f"""
WITH {_FRESH}, {REQUESTS_CTE}, {SUBJECT_RANKS_CTE},
due AS (
    SELECT DISTINCT cache_key, endpoint, subject_id, list_length
    FROM calls ANTI JOIN fresh USING (cache_key) WHERE is_valid AND is_known
)
SELECT cache_key, 'kept' AS change_kind, stored_at, NULL::BIGINT[] AS item_ids FROM fresh
UNION ALL
SELECT cache_key, if(cache_key IN (SELECT cache_key FROM cached_responses), 'replaced', 'inserted'),
    {_CLOCK}, list(item_id ORDER BY item_rank)
FROM due JOIN subject_ranks USING (endpoint, subject_id)
WHERE item_rank <= list_length GROUP BY cache_key"""

STALE_CACHE_AUDIT = f"""
WITH {_WELL_FORMED_LISTS}, {DOT_RANKS_CTE},
served AS (
    SELECT cache_key, key_parts[2]::BIGINT AS visitor_id, key_parts[3]::BIGINT AS list_length,
        [json_extract(element, '$.item_id')::BIGINT FOR element IN elements] AS cached_ids
    FROM lists WHERE key_parts[1] = 'recommendations' AND list_length > 0
),
compared AS (
    SELECT cache_key, visitor_id, cached_ids,
        coalesce(list(item_id ORDER BY item_rank) FILTER (item_rank <= list_length), [])
            AS current_ids
    FROM served LEFT JOIN dot_ranks USING (visitor_id) GROUP BY ALL
)
SELECT cache_key, visitor_id, len(cached_ids) AS cached_items, len(current_ids) AS current_items,
    len(list_intersect(cached_ids, current_ids)) AS shared_items,
    cached_ids != current_ids AS is_stale
FROM compared"""
