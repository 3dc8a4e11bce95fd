"""Helpers for writing small input tables and comparing results regardless of row order."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us")
LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
VECTOR = pa.list_(pa.float32())

SCHEMAS = {
    "raw_events": dict(
        event_time=TIME,
        visitor_id=LONG,
        event_type=TEXT,
        item_id=LONG,
        transaction_id=LONG,
    ),
    "event_log_lines": dict(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "topic_messages": dict(
        partition_no=LONG, offset_no=LONG, received_at=TIME, payload=TEXT
    ),
    "offset_commits": dict(
        group_name=TEXT, partition_no=LONG, next_offset=LONG, committed_at=TIME
    ),
    "visitor_factors": dict(visitor_id=LONG, visitor_code=LONG, factors=VECTOR),
    "item_factors": dict(item_id=LONG, item_code=LONG, factors=VECTOR),
    "api_requests": dict(
        request_id=LONG,
        requested_at=TIME,
        endpoint=TEXT,
        visitor_id=LONG,
        item_id=LONG,
        n=INT,
    ),
    "cached_responses": dict(cache_key=TEXT, response_json=TEXT, stored_at=TIME),
    "training_runs": dict(
        run_id=TEXT,
        sweep_id=LONG,
        started_at=TIME,
        factors=INT,
        regularization=pa.float64(),
        iterations=INT,
        precision_10=pa.float64(),
    ),
}

NOON = datetime(2025, 7, 5, 12)


def at(**offset):
    """Return a timestamp relative to NOON."""
    return NOON + timedelta(**offset)


def write_table(data_dir, name, rows, part=None):
    """Write rows as a single Parquet file, or as part file ``part`` in the table's directory."""
    schema = pa.schema(SCHEMAS[name])
    path = Path(data_dir) / f"{name}.parquet"
    if part is not None:
        path.mkdir(exist_ok=True)
        path = path / f"part-{part}.parquet"
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_table_rows(data_dir, name):
    """Read all rows of a table, dropping the ``batch`` column if present."""
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return collect_rows(
        table.drop_columns(
            [column for column in table.column_names if column == "batch"]
        )
    )


def run_sql(data_dir, sql, tables=SCHEMAS):
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.register(name, pq.read_table(path))
        return pa.table(connection.sql(sql).arrow())


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples, converting structs to tuples too."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [_normalize_value(row) for row in table.to_pylist()]


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(field) for field in value.values())
    return (
        [_normalize_value(element) for element in value]
        if isinstance(value, list)
        else value
    )


def _sort_key(row):
    """Sort by exact values first; floats only break ties because they may differ by rounding."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
