"""Tests for the ID policy checks at boundary values and when disabled."""

import pytest

from tests.support import at, collect_by_key, make_df, stored, make_submission, trace
from thumbtrace.operators.policies import with_format_issues, with_trace_age
from thumbtrace.operators.traces import TraceLookups
from thumbtrace.operators.uniqueness import with_last_collision
from thumbtrace.schemas import FEEDBACK_SCHEMA, SUBMISSIONS_SCHEMA, TRACES_SCHEMA


@pytest.mark.parametrize(
    ("pattern", "flagged"), [("a|b$", {"xa", "b\r"}), (None, set())]
)
def test_id_pattern_is_anchored_at_start_only(spark, pattern, flagged):
    trace_ids = ["a", "ax", "xa", "b\n", "b\r", "", None]
    df = make_df(
        spark,
        [make_submission(i, trace_id=trace_id) for i, trace_id in enumerate(trace_ids)],
        SUBMISSIONS_SCHEMA,
    )
    issues = collect_by_key(
        with_format_issues(df, pattern, None), "trace_id", "trace_issue"
    )
    assert {trace_id for trace_id, issue in issues.items() if issue} == flagged


@pytest.mark.parametrize("max_age", [60, 0, None])
def test_max_trace_age_is_inclusive(spark, max_age):
    lookups = TraceLookups.of(
        make_df(
            spark,
            [trace("t", seconds=-9), trace("t"), trace("untimed", seconds=None)],
            TRACES_SCHEMA,
        )
    )
    rows = [
        make_submission(1, 60, trace_id="t"),
        make_submission(2, 60.000001, trace_id="t"),
        make_submission(3, trace_id="untimed"),
    ]
    issues = collect_by_key(
        with_trace_age(make_df(spark, rows, SUBMISSIONS_SCHEMA), lookups, max_age),
        "submission_id",
        "age_issue",
    )
    expected = {1: None, 2: "trace_id_too_old", 3: "trace_id_not_found"}
    assert issues == (expected if max_age else dict.fromkeys(expected))


@pytest.mark.parametrize("window", [60, 0, None])
def test_only_anonymous_feedback_collides_across_users(spark, window):
    feedback_df = make_df(
        spark, [stored("named", user_id="u"), stored("anonymous", -1)], FEEDBACK_SCHEMA
    )
    cases = [(60, "u"), (60.000001, "u"), (5, "other"), (5, None), (5, "")]
    rows = [
        make_submission(i, seconds, user_id=user_id)
        for i, (seconds, user_id) in enumerate(cases)
    ]
    result_df = with_last_collision(
        make_df(spark, rows, SUBMISSIONS_SCHEMA), window, feedback_df
    )
    expected = {0: at(0), 1: None, 2: None, 3: at(0), 4: at(0)}
    assert collect_by_key(result_df, "submission_id", "last_collision_at") == (
        expected if window else dict.fromkeys(expected)
    )
