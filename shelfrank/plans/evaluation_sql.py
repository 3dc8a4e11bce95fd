"""DuckDB reference queries for the exact jobs in ``evaluation``."""

from shelfrank.plans.shared_sql import (
    DOT_RANKS_CTE,
    INTERACTIONS_CTE,
    SCORE_EXPR,
    TIME_SPLIT_CTE,
)

_RANKED_TARGETS_CTE = f"""{TIME_SPLIT_CTE}, {DOT_RANKS_CTE},
unseen_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, item_id) AS item_rank,
        count(*) OVER (PARTITION BY visitor_id) AS candidate_count
    FROM dots ANTI JOIN train USING (visitor_id, item_id)
),
targets AS (
    SELECT visitor_id, item_id, unseen_ranks.score, item_rank, candidate_count
    FROM test SEMI JOIN visitor_factors USING (visitor_id) SEMI JOIN item_factors USING (item_id)
    LEFT JOIN unseen_ranks USING (visitor_id, item_id)
)"""

_HITS_BY_VISITOR = """(
    SELECT visitor_id, count(*) FILTER (item_rank <= 10) AS found, least(count(*), 10) AS possible
    FROM targets GROUP BY visitor_id
)"""

_PRECISION_AGGREGATES = """count(*) AS visitor_count, coalesce(sum(found), 0)::BIGINT AS hits,
    coalesce(sum(possible), 0)::BIGINT AS possible_hits,
    sum(found) / sum(possible) AS precision_10"""

PRECISION_AT_10 = (
    f"WITH {_RANKED_TARGETS_CTE} SELECT {_PRECISION_AGGREGATES} FROM {_HITS_BY_VISITOR}"
)

RANKING_METRICS_BY_DEPTH = f"""
WITH {_RANKED_TARGETS_CTE}, depths(top_k) AS (VALUES (5), (10), (20)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY item_rank NULLS LAST) AS hit_no
    FROM targets
),
visitors AS (
    SELECT top_k, count(*) AS target_count, least(top_k, count(*)) AS possible,
        count(*) FILTER (item_rank <= top_k) AS found,
        sum(if(item_rank <= top_k, hit_no / item_rank, 0)) AS precisions,
        sum(if(item_rank <= top_k, 1 / log2(item_rank + 1), 0)) AS gain,
        sum(if(hit_no <= top_k, 1 / log2(hit_no + 1), 0)) AS best_gain
    FROM numbered, depths GROUP BY top_k, visitor_id
)
SELECT top_k, sum(found) / sum(possible) AS precision_k, sum(found) / sum(target_count) AS recall_k,
    avg(precisions / possible) AS map_k, avg(gain / best_gain) AS ndcg_k
FROM depths LEFT JOIN visitors USING (top_k) GROUP BY top_k"""

PRECISION_BY_HISTORY_SIZE = f"""
WITH {_RANKED_TARGETS_CTE},
classes AS (
    SELECT visitor_id, pow(2, floor(log2(count(*))))::BIGINT AS size FROM train GROUP BY ALL
)
SELECT coalesce(size, 0) AS history_from, {_PRECISION_AGGREGATES}
FROM {_HITS_BY_VISITOR} LEFT JOIN classes USING (visitor_id) GROUP BY history_from"""

POPULARITY_BASELINE_PRECISION = f"""
WITH {TIME_SPLIT_CTE},
popularity AS (SELECT item_id, sum(score) AS total FROM train GROUP BY item_id),
ranks AS (
    SELECT visitor_id, item_id,
        row_number() OVER (PARTITION BY visitor_id ORDER BY total DESC, item_id) AS item_rank
    FROM (SELECT * FROM (SELECT DISTINCT visitor_id FROM test), popularity)
    ANTI JOIN train USING (visitor_id, item_id)
),
targets AS (
    SELECT visitor_id, item_rank
    FROM test SEMI JOIN train a USING (visitor_id) SEMI JOIN train b USING (item_id)
    LEFT JOIN ranks USING (visitor_id, item_id)
)
SELECT {_PRECISION_AGGREGATES} FROM {_HITS_BY_VISITOR}"""

HELD_OUT_ITEM_RANKS = (
    f"WITH {_RANKED_TARGETS_CTE} SELECT * FROM targets WHERE item_rank IS NOT NULL"
)

MODEL_LOSS = f"""
WITH {DOT_RANKS_CTE},
positive AS (
    SELECT visitor_id, item_id, {SCORE_EXPR} AS confidence FROM raw_events
    GROUP BY ALL HAVING confidence > 0
),
elements(element) AS (
    SELECT unnest(factors)::DOUBLE FROM visitor_factors
    UNION ALL SELECT unnest(factors)::DOUBLE FROM item_factors
),
parts AS (
    SELECT count(confidence) AS positive_pairs,
        coalesce(fsum(confidence * pow(1 - score, 2)), 0) AS positive_loss,
        coalesce(fsum(score * score) FILTER (confidence IS NULL), 0) AS other_loss,
        (SELECT 0.01 * coalesce(fsum(element * element), 0) FROM elements) AS penalty
    FROM dots LEFT JOIN positive USING (visitor_id, item_id)
)
SELECT *, positive_loss + other_loss + penalty AS objective FROM parts"""

ITEM_EXPOSURE = f"""
WITH {DOT_RANKS_CTE}
SELECT i.item_id, count(item_rank) AS times_listed, count(*) FILTER (item_rank = 1) AS times_first,
    avg(item_rank) AS mean_rank,
    (SELECT count(DISTINCT visitor_id) FROM raw_events e WHERE e.item_id = i.item_id)
        AS visitor_count
FROM item_factors i LEFT JOIN dot_ranks r ON r.item_id = i.item_id AND item_rank <= 10
GROUP BY i.item_id"""

SEEN_ITEMS_IN_SERVED_LISTS = f"""
WITH {DOT_RANKS_CTE}
SELECT visitor_id, count(DISTINCT item_id) AS history_items,
    count(DISTINCT item_id) FILTER (item_rank <= 10) AS seen_listed,
    count(DISTINCT item_id) FILTER (item_rank <= 10 AND event_type = 'transaction') AS bought_listed
FROM visitor_factors LEFT JOIN raw_events USING (visitor_id)
LEFT JOIN dot_ranks USING (visitor_id, item_id) GROUP BY visitor_id"""

MODEL_COVERAGE_BY_DAY = f"""
WITH {INTERACTIONS_CTE}
SELECT event_time::DATE AS event_date, count(*) AS event_count,
    count(visitor_code + item_code) AS covered_events, covered_events / event_count AS coverage,
    count(DISTINCT visitor_id) FILTER (visitor_code IS NULL) AS unknown_visitors,
    count(DISTINCT item_id) FILTER (item_code IS NULL) AS unknown_items
FROM interactions LEFT JOIN visitor_factors USING (visitor_id)
LEFT JOIN item_factors USING (item_id) GROUP BY event_date"""
