"""Test the ingest job with tight rate limits, reruns, restarts and invalid settings."""

from dataclasses import replace
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from tests.brute_force import ReferenceService
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    collect_by_key,
    make_df,
    read_rows,
    read_journal_records,
    collect_rows,
    make_submission,
    trace,
    write_file,
)
from thumbtrace.plans.ingest import IngestJob
from thumbtrace.plans.purge import process_purge_queue
from thumbtrace.reports.traffic import count_outcomes
from thumbtrace.schemas import PURGE_REQUESTS_SCHEMA, SUBMISSIONS_SCHEMA, TRACES_SCHEMA
from thumbtrace.settings import IdValidationPolicies, RateLimits
from thumbtrace.sources.replay import StreamReplay
from thumbtrace.sources.tables import FeedbackTable, UpsertTable, Table
from thumbtrace.streaming.intake import (
    SEEN_PAYLOADS_SCHEMA,
    QUOTA_DECISIONS_SCHEMA,
    start_deduplication,
    start_ingest,
    start_rate_limit,
)

TIGHT_QUOTAS = RateLimits(window_seconds=10, per_ip=40, per_token=25, per_user=3)
UNIQUENESS_POLICIES = IdValidationPolicies(
    tracking_mode="strict", uniqueness_seconds=15
)
RESPONSE_COLUMNS = (
    "submission_id",
    "status_code",
    "error",
    "details",
    "warnings",
    "retry_after",
    "was_duplicate",
)


@pytest.fixture
def new_job(spark, feedback, tmp_path):
    return partial(IngestJob, spark, feedback.location, str(tmp_path / "outcomes"))


@pytest.fixture
def crowd(spark):
    """Build two minutes of requests with few senders and payloads, so all limiters interact. The token is fake."""
    rng = Random(3)
    rows = [
        make_submission(
            i,
            rng.randrange(240) / 2,
            client_ip=rng.choice(["a", "a", "a", "b"]),
            auth_header=rng.choice(["Bearer made-up", None]),
            user_id=rng.choice(["u", "u", "u", "v", "", None]),
            tracking_id=rng.choice(
                ["track-0"] * 5 + [f"track-{j}" for j in range(8)] + [" "]
            ),
            request_id=f"rq-{rng.randrange(4)}",
        )
        for i in range(800)
    ]
    return make_df(spark, rows, SUBMISSIONS_SCHEMA)


def assert_matches_reference(job: IngestJob, *batches, traces=None) -> None:
    reference = ReferenceService([], traces, job.quotas, job.policies)
    expected = [
        response
        for batch_df in batches
        for response in reference.answer_all(collect_rows(batch_df))
    ]
    expected = [
        {name: response[name] for name in RESPONSE_COLUMNS} for response in expected
    ]
    assert_same_rows(
        collect_rows(job.outcome_table.read().select(*RESPONSE_COLUMNS)), expected
    )
    assert_same_rows(collect_rows(job.feedback_table.read()), reference.table)


def test_ingest_with_uniqueness_and_rate_limits_matches_reference(new_job, crowd):
    job = new_job(quotas=TIGHT_QUOTAS, policies=UNIQUENESS_POLICIES)
    job.run(crowd)
    assert_matches_reference(job, crowd)


def test_rerun_is_idempotent(new_job, crowd, hostile_dir):
    job = new_job(f"{hostile_dir}/traces.parquet", quotas=None)
    job.run(crowd)
    job.run(crowd)
    assert_matches_reference(job, crowd, traces=read_rows(hostile_dir, "traces"))


def test_quota_usage_persists_across_runs_and_applies_to_late_requests(
    new_job, crowd, tmp_path
):
    job = new_job(
        quotas=TIGHT_QUOTAS,
        policies=UNIQUENESS_POLICIES,
        journal=str(tmp_path / "journal"),
    )
    in_first_run = (col("received_at") < at(60)) & (col("submission_id") % 7 > 0)
    job.run(crowd.filter(in_first_run))
    job.run(crowd)
    assert_matches_reference(
        job, crowd.filter(in_first_run), crowd.filter(~in_first_run)
    )
    late_count = crowd.filter(~in_first_run & (col("received_at") < at(59.5))).count()
    assert [
        record["late_requests"] for record in read_journal_records(tmp_path / "journal")
    ] == [0, late_count]


def test_rerun_does_not_restore_purged_data(spark, new_job, tmp_path):
    rows = [
        make_submission(1, user_id="u"),
        make_submission(2, user_id="u", pims=""),
        make_submission(3, user_id="other"),
    ]
    job = new_job(quotas=None)
    requests_df = make_df(spark, rows, SUBMISSIONS_SCHEMA)
    queue_df = make_df(
        spark,
        [{"purge_id": 9, "requested_at": NOW, "user_id": "u", "dry_run": False}],
        PURGE_REQUESTS_SCHEMA,
    )
    job.run(requests_df)
    process_purge_queue(
        queue_df, job.feedback, str(tmp_path / "report"), outcomes=job.outcomes
    )
    job.run(requests_df)

    assert list(collect_by_key(job.feedback_table.read(), "user_id", "pims")) == [
        "other"
    ]
    outcomes = collect_by_key(
        job.outcome_table.read(),
        "submission_id",
        "status_code",
        "rejected_payload",
        "purge_id",
    )
    assert outcomes == {1: (200, None, None), 2: (400, None, 9), 3: (200, None, None)}


def test_partially_written_run_must_complete_before_next_run(spark, new_job):
    class UnwritableFeedbackTable(FeedbackTable):
        def append(self, rows, label=None):
            raise OSError("crashed before the feedback was stored")

    job = new_job(quotas=None)
    requests_df = make_df(
        spark, [make_submission(1), make_submission(2)], SUBMISSIONS_SCHEMA
    )

    class CrashingIngestJob(IngestJob):
        feedback_table = UnwritableFeedbackTable(job.spark, job.feedback)

    with pytest.raises(OSError, match="crashed"):
        CrashingIngestJob(**vars(job)).run(requests_df.filter("submission_id = 1"))
    with pytest.raises(ValueError, match="stopped midway"):
        job.run(requests_df.filter("submission_id = 2"))
    job.run(requests_df)
    assert_matches_reference(job, requests_df)


def test_late_file_does_not_bypass_rate_limit(spark, tmp_path):
    arrivals = [
        (0, 0, "u"),
        (0, 50, "u"),
        (0, 500, "other"),
        (1, 10, "u"),
        (1, 20, "u"),
    ]
    rows = [
        make_submission(10 * batch_no + i, seconds, user_id=user)
        for i, (batch_no, seconds, user) in enumerate(arrivals)
    ]
    decisions_table = Table(spark, str(tmp_path / "decisions"), QUOTA_DECISIONS_SCHEMA)
    replay = StreamReplay(
        make_df(spark, rows, SUBMISSIONS_SCHEMA),
        expr("submission_id DIV 10"),
        str(tmp_path / "requests"),
    )
    replay.run(
        start_rate_limit,
        col("user_id"),
        1,
        60,
        decisions_table,
        str(tmp_path / "checkpoint"),
    )
    decisions = collect_by_key(
        decisions_table.read().filter("quota_key = 'u'"),
        "submission_id",
        "judged_at",
        "retry_after",
    )
    assert decisions == {
        0: (at(0), 0),
        1: (at(50), 11),
        13: (at(500), 0),
        14: (at(500), 61),
    }


def test_static_trace_log_is_read_only_once(spark, new_job, tmp_path):
    write_file(
        tmp_path / "traces" / "log.parquet", [trace("t", "track-1")], TRACES_SCHEMA
    )
    job = new_job(str(tmp_path / "traces"), quotas=None)
    start_query = partial(start_ingest, fixed_traces=True)
    replay = StreamReplay(
        make_df(spark, [make_submission(1), make_submission(2)], SUBMISSIONS_SCHEMA),
        col("submission_id"),
        f"{tmp_path}/in",
    )
    replay.step(start_query, job, str(tmp_path / "checkpoint"))
    write_file(tmp_path / "traces" / "log.parquet", [], TRACES_SCHEMA)
    replay.step(start_query, job, str(tmp_path / "checkpoint"))
    assert collect_by_key(
        job.outcome_table.read(), "submission_id", "link_target_trace_id"
    ) == {1: "t", 2: "t"}


def test_stream_restarted_after_crash_matches_single_run(new_job, crowd, tmp_path):
    job = new_job(quotas=TIGHT_QUOTAS, policies=UNIQUENESS_POLICIES)
    checkpoint = str(tmp_path / "checkpoint")
    replay = StreamReplay.in_arrival_order(crowd, 2, str(tmp_path / "requests"))

    class FailAfterAppendTable(FeedbackTable):
        def append(self, rows, label=None):
            super().append(rows, label)
            raise OSError("crashed before the quota was stored")

    class CrashingIngestJob(IngestJob):
        feedback_table = FailAfterAppendTable(job.spark, job.feedback)

    with pytest.raises(StreamingQueryException, match="crashed"):
        replay.step(start_ingest, CrashingIngestJob(**vars(job)), checkpoint)
    replay.run(start_ingest, job, checkpoint)

    assert_matches_reference(job, crowd)
    retained_timestamps = [
        row["judged_at"]
        for row in collect_rows(job.ledger.after(job.outcome_table.appends()).spent)
    ]
    assert min(retained_timestamps) >= at(119.5 - TIGHT_QUOTAS.window_seconds)


def test_replayed_batch_does_not_double_count_duplicates(spark, tmp_path):
    class FailAfterUpsertTable(UpsertTable):
        def upsert(self, rows, label=None):
            super().upsert(rows, label)
            raise OSError("crashed before the checkpoint")

    table_args = (
        spark,
        str(tmp_path / "payloads"),
        SEEN_PAYLOADS_SCHEMA,
        ["payload_hash"],
    )
    duplicates_df = make_df(
        spark,
        [make_submission(i, i, request_id="same") for i in range(10)],
        SUBMISSIONS_SCHEMA,
    )
    replay = StreamReplay.out_of_order(
        duplicates_df, "submission_id", 2, str(tmp_path / "requests")
    )
    with pytest.raises(StreamingQueryException, match="crashed"):
        replay.step(
            start_deduplication,
            FailAfterUpsertTable(*table_args),
            str(tmp_path / "checkpoint"),
        )
    replay.run(
        start_deduplication, UpsertTable(*table_args), str(tmp_path / "checkpoint")
    )

    assert collect_by_key(
        UpsertTable(*table_args).read(), "first_submission_id", "deliveries"
    ) == {0: 10}


def test_trace_age_check_without_trace_log_returns_500(spark, new_job):
    job = new_job(quotas=None, policies=IdValidationPolicies(trace_max_age_seconds=60))
    job.run(
        make_df(
            spark,
            [make_submission(1, trace_id="trace-1"), make_submission(2, trace_id="")],
            SUBMISSIONS_SCHEMA,
        )
    )
    assert collect_by_key(
        job.outcome_table.read(),
        "submission_id",
        "status_code",
        "details",
        "link_reason",
    ) == {
        1: (500, ["trace_table_unconfigured"], None),
        2: (200, [], "trace_table_unconfigured"),
    }
    counters = collect_by_key(
        count_outcomes(job.outcome_table.read()), "counter_name", "total"
    )
    assert counters == {
        "policy_check_failed": 1,
        "accepted": 1,
        "link_mode_no_match": 1,
    }


def test_disabled_policies_produce_no_errors_or_warnings(spark, new_job):
    policies = IdValidationPolicies("off", "trace-", 60, "off", "other-", 60)
    job = new_job(quotas=None, policies=policies)
    job.run(
        make_df(
            spark,
            [make_submission(1, trace_id="odd"), make_submission(2)],
            SUBMISSIONS_SCHEMA,
        )
    )
    assert collect_by_key(
        job.outcome_table.read(), "submission_id", "status_code", "warnings"
    ) == {
        1: (200, []),
        2: (200, []),
    }


def test_invalid_settings_fail_fast(new_job, tmp_path):
    with pytest.raises(FileNotFoundError, match="provision"):
        replace(new_job(), feedback=str(tmp_path / "mistyped"))
    with pytest.raises(ValueError, match="regular expression"):
        new_job(policies=IdValidationPolicies(tracking_pattern="track-["))
    with pytest.raises(ValueError, match="unknown policy mode"):
        IdValidationPolicies(trace_mode="loud")
