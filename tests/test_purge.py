"""Tests for purging feedback by rule and from a queue of purge requests."""

from pathlib import Path

import pytest

from tests.support import NOW, at, collect_by_key, make_df, stored
from thumbtrace.operators.purging import matches_rule
from thumbtrace.plans.purge import purge, process_purge_queue, purge_rejected_payloads
from thumbtrace.schemas import FEEDBACK_SCHEMA, OUTCOMES_SCHEMA, PURGE_REQUESTS_SCHEMA
from thumbtrace.settings import PurgeRule
from thumbtrace.sources.tables import OutcomeTable

ROWS = [
    stored("older", -0.000001, user_id="u"),
    stored("one_day_old", 0, user_id="u", pims="other"),
    stored("anonymous", 5),
    stored("upper_case", 5, user_id="U"),
]


def ids(df) -> set[str]:
    return set(collect_by_key(df, "feedback_id", "ingested_at"))


@pytest.mark.parametrize(
    ("rule", "remaining"),
    [
        (PurgeRule(retention_days=1), {"one_day_old", "anonymous", "upper_case"}),
        (PurgeRule(retention_days=0), set()),
        (PurgeRule(user_id="u", pims=""), {"anonymous", "upper_case"}),
        (PurgeRule(user_id="u", pims="other"), {"older", "anonymous", "upper_case"}),
    ],
)
def test_rule_matches_only_rows_meeting_all_conditions(spark, rule, remaining):
    assert (
        ids(make_df(spark, ROWS, FEEDBACK_SCHEMA).filter(~matches_rule(rule, NOW)))
        == remaining
    )


def test_rule_without_conditions_is_rejected():
    with pytest.raises(ValueError, match="everything"):
        PurgeRule(tracking_id="")


def test_dry_run_and_rerun_delete_nothing(spark, feedback):
    feedback.append(make_df(spark, ROWS, FEEDBACK_SCHEMA))
    match_counts = [
        purge(spark, feedback.location, PurgeRule(user_id="u"), dry_run)
        for dry_run in (True, False, False)
    ]
    assert match_counts == [2, 2, 0]
    assert ids(feedback.read()) == {"anonymous", "upper_case"}


def test_retention_purge_rewrites_only_cutoff_partition(spark, feedback):
    hour_offsets = {"expired": -60, "just_expired": -40, "just_kept": -30, "recent": 1}
    feedback.replace(
        make_df(
            spark,
            [stored(name, hour * 3600) for name, hour in hour_offsets.items()],
            FEEDBACK_SCHEMA,
        )
    )
    files_before = set(feedback.read().inputFiles())

    assert (
        purge(spark, feedback.location, PurgeRule(retention_days=2), now=at(12 * 3600))
        == 2
    )

    assert ids(feedback.read()) == {"just_kept", "recent"}
    assert [
        Path(file).parent.name
        for file in set(feedback.read().inputFiles()) - files_before
    ] == ["ingest_date=2026-03-29"]
    dropped_partitions = [
        Path(location).name
        for location in feedback.superseded()
        if "ingest_date=2" in location
    ]
    assert dropped_partitions == ["ingest_date=2026-03-28", "ingest_date=2026-03-29"]


def test_purge_nulls_rejected_payloads_and_keeps_outcome_rows(spark, tmp_path):
    # The truncated body is synthetic test data.
    payloads = ['{"user_id": "u"}', '{"user_id": "other"}', '{"pims": "cut off', None]
    rows = [
        {"submission_id": i, "received_at": at(i), "rejected_payload": text}
        for i, text in enumerate(payloads)
    ]
    outcomes = OutcomeTable(spark, str(tmp_path))
    outcomes.append(make_df(spark, rows, OUTCOMES_SCHEMA))

    assert (
        purge_rejected_payloads(spark, outcomes.location, PurgeRule(user_id="u")) == 1
    )
    assert collect_by_key(outcomes.read(), "submission_id", "rejected_payload") == dict(
        enumerate([None, *payloads[1:]])
    )
    assert (
        purge_rejected_payloads(
            spark, outcomes.location, PurgeRule(retention_days=0), now=NOW
        )
        == 2
    )


def test_queue_attributes_deletes_to_first_match_and_reports_rejected_requests(
    spark, feedback, tmp_path
):
    feedback.append(make_df(spark, ROWS, FEEDBACK_SCHEMA))
    conditions = [
        {"pims": ""},
        {"pims": "sys", "dry_run": True},
        {"retention_days": 1},
        {"user_id": "u"},
    ]
    queue = [
        {"purge_id": i, "requested_at": at(i), "dry_run": False} | fields
        for i, fields in enumerate(conditions)
    ]
    args = (
        make_df(spark, queue, PURGE_REQUESTS_SCHEMA),
        feedback.location,
        str(tmp_path / "report"),
        NOW,
    )

    report = process_purge_queue(*args)

    assert collect_by_key(report.deleted, "feedback_id", "purge_id") == {
        "older": 2,
        "one_day_old": 3,
    }
    assert list(collect_by_key(report.refused, "purge_id", "pims")) == [0]
    assert ids(feedback.read()) == {"anonymous", "upper_case"}
    assert process_purge_queue(*args).deleted.isEmpty()
