"""Helpers for building small test datasets and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)
START = NOW - timedelta(days=1)


def parametrize_queries(*queries) -> pytest.MarkDecorator:
    """Parametrize a test over the given queries."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`, which is one day before `NOW`."""
    return START + timedelta(seconds=seconds)


def payload(**changes) -> dict:
    """Build a valid payload with only the required fields, then apply `changes`."""
    required = {
        "schema_version": "v1",
        "tracking_id": "track-1",
        "pims": "sys",
        "timestamp": "2026-03-31T00:00:00Z",
    }
    return required | changes


def make_submission(submission_id: int, seconds: float = 0, **changes) -> dict:
    """Build a valid submission whose payload is unique per submission ID unless `request_id` is overridden."""
    envelope = {"submission_id": submission_id, "received_at": at(seconds)}
    return envelope | payload(request_id=f"rq-{submission_id}") | changes


def stored(feedback_id: str, seconds: float = 0, **changes) -> dict:
    """Build an unmatched row for the feedback table."""
    metadata = {
        "feedback_id": feedback_id,
        "payload_hash": feedback_id,
        "ingested_at": at(seconds),
        "is_valid": True,
    }
    link_fields = {
        "link_mode": "no_match",
        "link_match_count": 0,
        "link_reason": "no_match",
    }
    return payload(timestamp=START) | metadata | link_fields | changes


def trace(
    trace_id: str | None,
    tracking_id: str | None = None,
    seconds: float | None = 0,
    **changes,
) -> dict:
    """Build a row for the trace log or the trace index."""
    row = {
        "trace_id": trace_id,
        "tracking_id": tracking_id,
        "request_time": None if seconds is None else at(seconds),
    }
    return (
        row
        | {"tags": {"tracking_id": tracking_id}, "logged_at": START, "batch_no": 1}
        | changes
    )


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_file(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def read_journal_records(journal_dir: Path) -> list[dict]:
    """Read the job records in a journal directory, oldest first."""
    return [json.loads(file.read_text()) for file in sorted(journal_dir.glob("*.json"))]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Map each key to its value, or to a tuple for multiple value columns. Keys must be unique."""
    rows = collect_rows(df.select(key_col, *value_cols))
    by_key = {
        row[key_col]: (
            row[value_cols[0]]
            if len(value_cols) == 1
            else tuple(row[name] for name in value_cols)
        )
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def run_duckdb_query(data_dir: str, statement: str) -> list[dict]:
    """Run SQL in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding in sums."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert not {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _same_value(actual_row[name], expected_row[name])
        }, actual_row


def _sort_key(row: dict) -> str:
    def normalize(value):
        if isinstance(value, datetime):
            return value.timestamp()
        return round(value, 6) if isinstance(value, float) else value

    return repr([normalize(row[name]) for name in sorted(row)])


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
