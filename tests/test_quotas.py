"""Tests for sliding-window rate limiting under normal and burst traffic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import at, collect_by_key, make_df, make_submission
from thumbtrace.functions.envelope import quota_keys
from thumbtrace.operators.quotas import (
    TieredRateLimiter,
    with_effective_time,
    rate_limit,
)
from thumbtrace.schemas import QUOTA_USAGE_SCHEMA, SUBMISSIONS_SCHEMA
from thumbtrace.settings import RateLimits


@pytest.fixture
def waits(spark, scratch):
    """Return a function that computes `retry_after` for one user's requests at the given offsets in seconds."""

    def get_retry_delays(
        offsets: list[float], limit: int, window_seconds: int = 60, usage_df=None
    ) -> list[int]:
        requests_df = make_df(
            spark,
            (
                make_submission(*id_and_offset, user_id="u")
                for id_and_offset in enumerate(offsets)
            ),
            SUBMISSIONS_SCHEMA,
        )
        result_df = rate_limit(
            requests_df,
            {"user": col("user_id")},
            {"user": limit},
            window_seconds,
            scratch,
            usage_df,
        )
        return [
            delay
            for _, delay in sorted(
                collect_by_key(result_df, "submission_id", "retry_after").items()
            )
        ]

    return get_retry_delays


def test_window_boundary_is_inclusive(waits):
    assert waits([0, 0, 59.5, 60, 60.000001], limit=1) == [0, 61, 1, 1, 0]


def test_rejected_requests_do_not_consume_quota(waits):
    assert waits([0, 1, 30, 59, 60.5, 61.5, 62], limit=2) == [0, 0, 31, 2, 0, 0, 59]


def test_usage_from_previous_run_counts_toward_limit(spark, waits):
    usage_df = make_df(
        spark,
        [{"tier": "user", "quota_key": "u", "judged_at": at(10)}] * 2,
        QUOTA_USAGE_SCHEMA,
    )
    assert waits([10, 20, 71], limit=3, usage_df=usage_df) == [0, 51, 0]


def test_tier_only_counts_requests_admitted_by_previous_tier(spark, scratch):
    # These are dummy tokens.
    clients = [
        ("a", "t1", "u1"),
        ("a", "t1", "u2"),
        ("a", "t2", "u2"),
        ("b", "t2", "u2"),
        ("b", "t3", "u2"),
    ]
    rows = [
        make_submission(i, i, client_ip=ip, auth_header=f"Bearer {token}", user_id=user)
        for i, (ip, token, user) in enumerate(clients)
    ]
    result_df = rate_limit(
        make_df(spark, rows, SUBMISSIONS_SCHEMA),
        quota_keys(),
        RateLimits(60, 2, 1, 1).limits,
        60,
        scratch,
    )
    assert collect_by_key(result_df, "submission_id", "refused_by") == {
        0: None,
        1: "token",
        2: "ip",
        3: None,
        4: "user",
    }


@pytest.mark.parametrize("steps_per_second", [1, 1000], ids=["tied", "distinct"])
def test_burst_traffic_matches_reference(waits, steps_per_second):
    rng = Random(steps_per_second)
    offsets = sorted(
        rng.randrange(60 * steps_per_second) / steps_per_second for _ in range(3000)
    )
    admitted_times = []
    expected = [
        brute_force.check_rate_limit(admitted_times, at(offset), 7, 5)
        for offset in offsets
    ]
    assert waits(offsets, limit=7, window_seconds=5) == expected


def test_steady_traffic_just_over_limit_matches_reference(waits):
    offsets = [i * 0.95 for i in range(1500)]
    admitted_times = []
    expected = [
        brute_force.check_rate_limit(admitted_times, at(offset), 60, 60)
        for offset in offsets
    ]
    assert any(expected) and waits(offsets, limit=60) == expected


def test_only_bursts_in_steady_traffic_are_processed_sequentially(spark, scratch):
    offsets = [i * 1.05 for i in range(2000)] + [630] * 5 + [1530] * 5
    requests_df = make_df(
        spark,
        (
            make_submission(*id_and_offset, user_id="u")
            for id_and_offset in enumerate(offsets)
        ),
        SUBMISSIONS_SCHEMA,
    )
    limiter = TieredRateLimiter(
        with_effective_time(requests_df),
        {"user": col("user_id")},
        {"user": 60},
        60,
        scratch,
    )
    group_sizes = collect_by_key(
        limiter.contested("user").groupBy("lane").count(), "lane", "count"
    )
    assert len(group_sizes) == 2 and max(group_sizes.values()) <= 3 * 60


def test_rejects_limit_below_one():
    with pytest.raises(ValueError, match="per_user"):
        RateLimits(per_user=0)
