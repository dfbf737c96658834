"""Check that incremental ingestion finds unprocessed requests and avoids unnecessary payload shuffles."""

from random import Random

import pytest

from tests.support import collect_by_key, make_df, make_submission, write_file
from tests.volumes import shuffles
from thumbtrace.operators.deduplication import filter_unprocessed
from thumbtrace.plans.ingest import IngestJob
from thumbtrace.schemas import OUTCOMES_SCHEMA, SUBMISSIONS_SCHEMA


@pytest.mark.parametrize(
    "answered", [[], [0, 1], [1, 3, 3], [5], [0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 5, 6]]
)
def test_finds_unprocessed_requests_regardless_of_arrival_time(spark, answered):
    rows = [
        make_submission(*id_and_offset)
        for id_and_offset in enumerate([0, 10, 10, 30, 40])
    ]
    rows += [make_submission(i, received_at=None) for i in (5, 6)]
    outcomes_df = make_df(
        spark, ({"submission_id": i} for i in answered), OUTCOMES_SCHEMA
    )
    unprocessed = collect_by_key(
        filter_unprocessed(make_df(spark, rows, SUBMISSIONS_SCHEMA), outcomes_df),
        "submission_id",
        "request_id",
    )
    assert unprocessed == {i: f"rq-{i}" for i in range(7) if i not in answered}


def test_processed_payloads_are_not_reshuffled(spark, tmp_path, feedback):
    # Use random hex digits as synthetic comments so that they do not compress.
    rows = [
        make_submission(i, i, feedback_comment_1=Random(i).randbytes(900).hex())
        for i in range(500)
    ]
    write_file(tmp_path / "requests.parquet", rows, SUBMISSIONS_SCHEMA)
    requests_df = spark.read.parquet(str(tmp_path / "requests.parquet"))
    job = IngestJob(spark, feedback.location, str(tmp_path / "outcomes"), quotas=None)
    job.run(requests_df.filter("submission_id < 495"))
    with shuffles(spark) as shuffle_metrics:
        job.run(requests_df)
    assert feedback.read().count() == 500 and shuffle_metrics["bytes"] < 100 * 1800
