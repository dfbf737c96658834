"""Tests for applying a rate limiter to a DataFrame of requests."""

from functools import partial

from thumbtrace.operators.gates import SlidingWindowLimiter
from thumbtrace.operators.ordered_scan import find_rejected_requests


def test_finds_rejected_requests_without_join(spark, capsys):
    time_exprs = "id * 400000 AS at", "timestamp_micros(id * 400000) AS received_at"
    requests_df = spark.range(6).selectExpr(
        "id AS submission_id", "'a' AS lane", *time_exprs
    )
    rejected_df = find_rejected_requests(
        requests_df, partial(SlidingWindowLimiter, 2, 1_000_000)
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (2, 800_000, 1_000_000),
        (5, 2_000_000, 2_200_000),
    ]
    rejected_df.explain()
    assert "Join" not in capsys.readouterr().out
