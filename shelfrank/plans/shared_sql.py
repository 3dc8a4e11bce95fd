"""DuckDB CTEs and SQL fragments shared by the ``*_sql`` modules.

They favor readability over performance and are only run on small tables.
"""

EVENT_FIELDS = "event_time, visitor_id, event_type, item_id, transaction_id"
HAS_VALID_TYPE = "coalesce(event_type IN ('view', 'addtocart', 'transaction'), false)"
SCORE_EXPR = """sum(CASE event_type WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2
                               WHEN 'transaction' THEN 5 ELSE 0 END)::BIGINT"""
EVENT_COUNT_AGGREGATES = """count(*) FILTER (event_type = 'view') AS total_views,
    count(*) FILTER (event_type = 'addtocart') AS total_addtocarts,
    count(*) FILTER (event_type = 'transaction') AS total_transactions"""
CONVERSION_RATE_EXPR = (
    "if(total_views > 0, total_transactions / total_views, 0) AS conversion_rate"
)

REJECTION_REASON_CASES = f"""WHEN event_time IS NULL THEN 'bad_timestamp'
        WHEN visitor_id IS NULL THEN 'bad_visitor_id'
        WHEN NOT {HAS_VALID_TYPE} THEN 'bad_event_type'
        WHEN item_id IS NULL THEN 'bad_item_id'"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*)'
_CSV_RECORD_PATTERN = (
    f"^{_CSV_FIELD_PATTERN}" + f"(?:,{_CSV_FIELD_PATTERN})?" * 4 + "(?:,|$)"
)


def _parse_csv_integer_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), try_cast({expr} AS BIGINT), NULL)"


def _parse_json_integer_sql(expr: str) -> str:
    return (
        rf"try_cast(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS BIGINT)"
    )


LOG_EVENTS_CTE = f"""
log_fields AS (
    SELECT *, [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN [
        regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', 1),
        regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', 2),
        regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', 3),
        regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', 4),
        regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', 5)]] AS fields
    FROM event_log_lines WHERE line_no > 1 AND line_text != ''
),
log_records AS (
    SELECT file_name, line_no, line_text, {_parse_csv_integer_sql("fields[1]")} AS millis,
        if(millis BETWEEN -62135596800000 AND 253402300799999, epoch_ms(millis), NULL)
            AS event_time,
        {_parse_csv_integer_sql("fields[2]")} AS visitor_id,
        fields[3] AS event_type,
        {_parse_csv_integer_sql("fields[4]")} AS item_id,
        {_parse_csv_integer_sql("fields[5]")} AS transaction_id,
        CASE {REJECTION_REASON_CASES}
            WHEN fields[5] != '' AND transaction_id IS NULL THEN 'bad_transaction_id' END AS reason
    FROM log_fields
),
log_events AS (SELECT {EVENT_FIELDS} FROM log_records WHERE reason IS NULL)"""

TOPIC_EVENTS_CTE = rf"""
bodies AS MATERIALIZED (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*[{{]'), payload, NULL) AS body
    FROM topic_messages
),
messages AS (
    SELECT partition_no, offset_no, received_at, payload, body ->> 'timestamp' AS stamp,
        try_cast(stamp AS DECIMAL(30, 6)) AS epoch_number,
        CASE WHEN regexp_full_match(stamp, '[+-]?[0-9]+(\.[0-9]+)?') THEN make_timestamp(
                (epoch_number * if(abs(epoch_number) > 2e10, 1000, 1000000))::BIGINT)
            WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ)))
            WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(stamp AS TIMESTAMP) END AS event_time,
        {_parse_json_integer_sql("body ->> 'visitor_id'")} AS visitor_id,
        body ->> 'event_type' AS event_type,
        {_parse_json_integer_sql("body ->> 'item_id'")} AS item_id,
        {_parse_json_integer_sql("body ->> 'transaction_id'")} AS transaction_id,
        CASE WHEN body IS NULL THEN 'malformed_json' {REJECTION_REASON_CASES}
            WHEN (body ->> 'transaction_id') IS NOT NULL AND transaction_id IS NULL
                THEN 'bad_transaction_id' END AS reason
    FROM bodies
),
topic_events AS (SELECT * FROM messages WHERE reason IS NULL)"""

COMMITTED_OFFSETS_CTE = """
positions AS (
    SELECT group_name, partition_no, next_offset AS committed_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1
),
consumer_positions AS (SELECT * FROM positions WHERE group_name = 'event_processor_v1')"""

INTERACTIONS_CTE = """
interactions AS (
    SELECT * FROM raw_events
    WHERE visitor_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
)"""

TIME_SPLIT_CTE = f"""{INTERACTIONS_CTE},
time_order AS (
    SELECT event_time, count(*) OVER (ORDER BY event_time) AS so_far, count(*) OVER () AS total
    FROM interactions
),
cutoffs AS (
    SELECT percent_no, min(event_time) AS cutoff
    FROM time_order, (VALUES (40), (60), (80), (100)) AS percents(percent_no)
    WHERE 100 * so_far >= percent_no * total GROUP BY percent_no
),
split_pairs AS (
    SELECT if(event_time <= cutoff, 'train', 'test') AS split_name, visitor_id, item_id,
        {SCORE_EXPR} AS score, cutoff
    FROM interactions, cutoffs WHERE percent_no = 80 GROUP BY ALL
),
train AS (SELECT visitor_id, item_id, score FROM split_pairs WHERE split_name = 'train'),
test AS (SELECT visitor_id, item_id, score FROM split_pairs WHERE split_name = 'test')"""

DOT_RANKS_CTE = """
dots AS (
    SELECT visitor_id, item_id, list_dot_product(v.factors::DOUBLE[], i.factors::DOUBLE[]) AS score
    FROM visitor_factors v, item_factors i
),
dot_ranks AS (
    SELECT visitor_id,
        (row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, item_id))::INT
            AS item_rank,
        item_id, score
    FROM dots
)"""

COSINE_RANKS_CTE = """
measured_items AS (
    SELECT item_id, factors::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM item_factors
),
cosines AS (
    SELECT a.item_id, b.item_id AS similar_item_id,
        if(a.norm * b.norm = 0, 0, list_dot_product(a.vector, b.vector) / (a.norm * b.norm))
            AS score
    FROM measured_items a, measured_items b
),
cosine_ranks AS (
    SELECT item_id,
        (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, similar_item_id))
            ::INT AS item_rank,
        similar_item_id, score
    FROM cosines
)"""

REQUESTS_CTE = """
calls AS (
    SELECT request_id, requested_at, endpoint,
        if(endpoint = 'similar', item_id, visitor_id) AS subject_id,
        coalesce(n, 10) AS list_length,
        subject_id IS NOT NULL AND list_length > 0 AS is_valid,
        coalesce(if(endpoint = 'similar', item_id IN (SELECT item_id FROM item_factors),
            visitor_id IN (SELECT visitor_id FROM visitor_factors)), false) AS is_known,
        concat_ws(':', endpoint, subject_id, list_length) AS cache_key
    FROM api_requests WHERE endpoint IN ('recommendations', 'similar')
)"""

SUBJECT_RANKS_CTE = f"""{DOT_RANKS_CTE}, {COSINE_RANKS_CTE},
subject_ranks(endpoint, subject_id, item_rank, item_id, score) AS (
    SELECT 'recommendations', * FROM dot_ranks UNION ALL SELECT 'similar', * FROM cosine_ranks
)"""


def entity_features_sql(events_table: str, *extra_aggregates: str) -> str:
    """Build the visitor and item features query over ``events_table``, with ``extra_aggregates``."""
    entity_pairs = (("visitor", "item"), ("item", "visitor"))
    return " UNION ALL ".join(f"""
        SELECT '{entity}' AS entity, {entity}_id AS entity_id, {EVENT_COUNT_AGGREGATES},
            count(DISTINCT {partner}_id) AS unique_interacted,
            {", ".join([CONVERSION_RATE_EXPR, *extra_aggregates])}
        FROM {events_table} GROUP BY {entity}_id""" for entity, partner in entity_pairs)
