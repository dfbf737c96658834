"""Test the ingest job's shuffle volume when its tables are too large to broadcast."""

from functools import partial
from random import Random

import pytest

from tests.support import collect_by_key, make_df, collect_rows, make_submission
from tests.volumes import shuffles
from thumbtrace.operators import admission
from thumbtrace.operators.uniqueness import stored_under_uniqueness
from thumbtrace.plans.ingest import IngestJob
from thumbtrace.reports.traffic import count_outcomes
from thumbtrace.schemas import SUBMISSIONS_SCHEMA
from thumbtrace.settings import IdValidationPolicies

COMMENT_BYTES = 2000


@pytest.fixture
def new_job(spark, feedback, tmp_path):
    return partial(
        IngestJob, spark, feedback.location, str(tmp_path / "outcomes"), quotas=None
    )


def make_large_submission(submission_id: int, **changes) -> dict:
    """Build a submission with a long synthetic comment, randomized so that it resists compression."""
    return make_submission(
        submission_id,
        feedback_comment_1=Random(submission_id).randbytes(COMMENT_BYTES // 2).hex(),
        **changes,
    )


def test_stored_payload_is_shuffled_once(spark, new_job):
    job = new_job()
    rows = [make_large_submission(i) for i in range(6000)]
    with shuffles(spark) as shuffle_metrics:
        job.run(make_df(spark, rows, SUBMISSIONS_SCHEMA))
    comments = collect_by_key(
        job.feedback_table.read(), "request_id", "feedback_comment_1"
    )
    assert comments == {row["request_id"]: row["feedback_comment_1"] for row in rows}
    assert shuffle_metrics["bytes"] < 1.5 * COMMENT_BYTES * len(rows)


def test_requests_with_duplicate_or_null_ids_are_linked_independently(
    spark, new_job, tmp_path
):
    traces_df = spark.range(4).selectExpr(
        "concat('t', id) AS trace_id", "timestamp_seconds(id) AS request_time"
    )
    traces_df.write.parquet(str(tmp_path / "traces"))
    job = new_job(str(tmp_path / "traces"))
    submission_id_by_trace = {"t0": 1, "t1": 1, "t2": None, "t3": None}
    job.run(
        make_df(
            spark,
            [
                make_submission(submission_id, trace_id=trace_id)
                for trace_id, submission_id in submission_id_by_trace.items()
            ],
            SUBMISSIONS_SCHEMA,
        )
    )
    links = [
        (row["link_target_trace_id"], row["submission_id"])
        for row in collect_rows(job.outcome_table.read())
    ]
    assert sorted(links) == list(submission_id_by_trace.items())


def test_strict_uniqueness_receives_hashes_only_for_duplicate_payloads(
    spark, new_job, monkeypatch
):
    payload_hashes = {}

    def capture_payload_hashes(candidates_df, *args):
        payload_hashes.update(collect_by_key(candidates_df, "submission_id", "payload"))
        return stored_under_uniqueness(candidates_df, *args)

    monkeypatch.setattr(admission, "stored_under_uniqueness", capture_payload_hashes)
    duplicates = [
        make_submission(1, request_id="same"),
        make_submission(2, 100, request_id="same"),
    ]
    job = new_job(
        policies=IdValidationPolicies(tracking_mode="strict", uniqueness_seconds=60)
    )
    job.run(
        make_df(
            spark,
            [*duplicates, make_submission(3, 110), make_submission(4, 120)],
            SUBMISSIONS_SCHEMA,
        )
    )
    outcomes = collect_by_key(
        job.outcome_table.read(), "submission_id", "status_code", "was_duplicate"
    )
    assert outcomes == {
        1: (200, False),
        2: (200, True),
        3: (200, False),
        4: (400, None),
    }
    assert {
        submission_id
        for submission_id, payload_hash in payload_hashes.items()
        if payload_hash
    } == {1, 2}


def test_warnings_do_not_reshuffle_trace_log_or_rejected_payloads(
    spark, new_job, tmp_path
):
    id_exprs = (
        "md5(string(id)) AS trace_id",
        "map('tracking_id', concat('track-', id)) AS tags",
    )
    spark.range(30_000).selectExpr(
        *id_exprs, "timestamp_seconds(id) AS request_time"
    ).write.parquet(f"{tmp_path}/traces")
    rows = [
        make_submission(0, trace_id="unknown"),
        *(make_large_submission(i, pims="") for i in range(1, 500)),
    ]
    job = new_job(
        f"{tmp_path}/traces", policies=IdValidationPolicies(trace_max_age_seconds=60)
    )
    with shuffles(spark) as shuffle_metrics:
        job.run(make_df(spark, rows, SUBMISSIONS_SCHEMA))
    outcomes = collect_by_key(
        job.outcome_table.read(), "submission_id", "warnings", "link_match_count"
    )
    assert outcomes == {0: (["trace_id_not_found"], 1)} | dict.fromkeys(
        range(1, 500), ([], None)
    )
    assert shuffle_metrics["rows"] < 2 * len(rows)
    assert shuffle_metrics["bytes"] < 1.5 * COMMENT_BYTES * len(rows)


def test_deduplication_does_not_shuffle_stored_hashes(spark, new_job, feedback):
    job = new_job()
    other_hashes_df = spark.range(20_000).selectExpr(
        "sha2(string(id), 256) AS payload_hash"
    )
    job.run(make_df(spark, [make_submission(1, request_id="same")], SUBMISSIONS_SCHEMA))
    feedback.append(other_hashes_df.crossJoin(feedback.read().drop("payload_hash")))
    with shuffles(spark) as shuffle_metrics:
        job.run(
            make_df(
                spark,
                [make_submission(2, request_id="same"), make_submission(3)],
                SUBMISSIONS_SCHEMA,
            )
        )
    counters = collect_by_key(
        count_outcomes(job.outcome_table.read()), "counter_name", "total"
    )
    assert counters == {"accepted": 3, "dedup_hit": 1, "link_mode_no_match": 3}
    assert shuffle_metrics["rows"] < 100
