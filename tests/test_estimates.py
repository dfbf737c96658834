"""Test that approximate aggregations are within tolerance of the exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import parametrize_queries, read_rows, run_duckdb_query
from thumbtrace.queries import audits, insights
from thumbtrace.queries.audits_sql import LOG_EVENTS


def assert_is_quantile(estimate: float, quantile: float, values: list[float]) -> None:
    assert sum(value < estimate for value in values) <= (quantile + 0.001) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.001) * len(
        values
    )


@parametrize_queries(insights.approx_feedback_reach)
def test_reach_distinct_counts_are_within_tolerance(result, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "feedback"):
        week_start = row["ingested_at"].date() - timedelta(
            days=row["ingested_at"].weekday()
        )
        for period in (week_start.isoformat(), "all"):
            groups[row["pims"], period].append(row)

    assert sorted((row["pims"], row["period"]) for row in result) == sorted(groups)
    for row in result:
        records = groups[row["pims"], row["period"]]
        assert row["feedback_rows"] == len(records)
        for estimate_col, source_col in (
            ("approx_users", "user_id"),
            ("approx_conversations", "tracking_id"),
        ):
            assert row[estimate_col] == pytest.approx(
                len({record[source_col] for record in records} - {None, ""}), rel=0.03
            )


@parametrize_queries(insights.approx_feedback_delay)
def test_feedback_delay_percentiles_are_within_tolerance(result, data_dir):
    exact_delays_sql = """
        SELECT link_mode, list((epoch_us(ingested_at) - epoch_us(called_at)) / 1e6) AS delays
        FROM feedback JOIN (SELECT trace_id AS target, max(request_time) AS called_at FROM trace_index GROUP BY 1)
          ON target = link_target_trace_id
        WHERE link_mode <> 'no_match' AND called_at IS NOT NULL GROUP BY link_mode"""
    delays = {
        row["link_mode"]: row["delays"]
        for row in run_duckdb_query(data_dir, exact_delays_sql)
    }

    assert {row["link_mode"]: row["linked_rows"] for row in result} == {
        mode: len(delays[mode]) for mode in delays
    }
    for row in result:
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}_seconds"],
                percentile / 100,
                delays[row["link_mode"]],
            )


@parametrize_queries(audits.approx_request_latency)
def test_request_latency_percentiles_are_within_tolerance(result, data_dir):
    groups = defaultdict(list)
    for event in run_duckdb_query(data_dir, LOG_EVENTS):
        if (
            event["event"] == "request"
            and event["path"] is not None
            and event["latency_ms"] is not None
        ):
            groups[event["logged_at"].date(), event["path"]].append(event)

    assert sorted((row["log_date"], row["path"]) for row in result) == sorted(groups)
    for row in result:
        events = groups[row["log_date"], row["path"]]
        status_codes = [event["status_code"] or 0 for event in events]
        assert (row["requests"], row["throttled"]) == (
            len(events),
            status_codes.count(429),
        )
        assert row["server_errors"] == sum(code >= 500 for code in status_codes)
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile}_ms"],
                percentile / 100,
                [event["latency_ms"] for event in events],
            )
