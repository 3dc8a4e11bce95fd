"""DuckDB reference queries for the exact jobs in ``datasets``."""

from shelfrank.plans.shared_sql import SCORE_EXPR, TIME_SPLIT_CTE

EXACT_TRAIN_TEST_PAIRS = f"WITH {TIME_SPLIT_CTE} SELECT * FROM split_pairs"

ENCODE_INTERACTION_MATRICES = f"""
WITH {TIME_SPLIT_CTE}
SELECT split_name, visitor_id, item_id,
    (dense_rank() OVER (ORDER BY visitor_id) - 1)::INT AS visitor_code,
    (dense_rank() OVER (ORDER BY item_id) - 1)::INT AS item_code,
    score::DOUBLE AS score
FROM split_pairs SEMI JOIN train a USING (visitor_id) SEMI JOIN train b USING (item_id)"""

COLD_START_REPORT = f"""
WITH {TIME_SPLIT_CTE},
flagged AS (
    SELECT test.*, train.score IS NOT NULL AS is_repeat,
        visitor_id IN (SELECT visitor_id FROM train) AS visitor_known,
        item_id IN (SELECT item_id FROM train) AS item_known
    FROM test LEFT JOIN train USING (visitor_id, item_id)
)
SELECT visitor_known, item_known, count(*) AS pair_count,
    count(DISTINCT visitor_id) AS visitor_count, count(DISTINCT item_id) AS item_count,
    sum(score)::BIGINT AS total_score, count(*) FILTER (is_repeat) AS repeat_pairs,
    count(*) / (SELECT count(*) FROM test) AS pair_share
FROM flagged GROUP BY visitor_known, item_known"""

SPARSITY_PROFILE = """
WITH pairs AS (
    SELECT DISTINCT visitor_id, item_id FROM raw_events
    WHERE visitor_id IS NOT NULL AND item_id IS NOT NULL
),
ids AS (
    SELECT 'visitor' AS entity, count(*) AS partner_count FROM pairs GROUP BY visitor_id
    UNION ALL SELECT 'item', count(*) FROM pairs GROUP BY item_id
)
SELECT DISTINCT entity, partner_count,
    count(*) OVER (PARTITION BY entity, partner_count) AS id_count,
    cume_dist() OVER up_to AS id_share_up_to,
    sum(partner_count) OVER up_to / (SELECT count(*) FROM pairs) AS pair_share_up_to
FROM ids WINDOW up_to AS (PARTITION BY entity ORDER BY partner_count)"""

BACKTEST_SPLITS = f"""
WITH {TIME_SPLIT_CTE},
scored AS (
    SELECT a.percent_no AS train_percent,
        if(event_time <= a.cutoff, 'train', 'test') AS split_name,
        visitor_id, item_id, {SCORE_EXPR} AS score
    FROM cutoffs a JOIN cutoffs b ON b.percent_no = a.percent_no + 20
    JOIN interactions ON event_time <= b.cutoff GROUP BY ALL
),
trained AS (SELECT * FROM scored WHERE split_name = 'train')
SELECT * FROM scored
SEMI JOIN trained a USING (train_percent, visitor_id)
SEMI JOIN trained b USING (train_percent, item_id)"""
