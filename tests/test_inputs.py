"""Test partitioned inputs, schema validation and merging, request quarantine and Bloom filter size."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    parametrize_queries,
    collect_by_key,
    make_df,
    read_rows,
    run_duckdb_query,
    stored,
    make_submission,
    trace,
    write_file,
)
from tests.test_queries_match_sql import STATEMENTS
from thumbtrace.plans import triage
from thumbtrace.plans.purge import purge
from thumbtrace.queries import housekeeping, linking, requests, streams
from thumbtrace.schemas import (
    FEEDBACK_SCHEMA,
    LINK_FIELDS,
    RAW_REQUESTS_SCHEMA,
    SUBMISSIONS_SCHEMA,
    TRACES_SCHEMA,
)
from thumbtrace.settings import STREAM_BACKLOG_LIMITS, PurgeRule
from thumbtrace.sources.inputs import read_input, read_traces, stream_input
from thumbtrace.streaming.micro_batches import start_micro_batch_query


def drop_field(schema: StructType, column: str) -> StructType:
    return StructType([field for field in schema if field.name != column])


@parametrize_queries(
    housekeeping.purge_by_retention,
    linking.upsert_trace_index,
    requests.validate_submissions,
)
@pytest.mark.parametrize("data_dir", ["partitioned"], indirect=True)
def test_partitioned_and_single_file_inputs_produce_same_rows(
    result, query, sample_dir
):
    assert_same_rows(result, run_duckdb_query(sample_dir, STATEMENTS[query]))


@parametrize_queries(streams.link_stream)
@pytest.mark.parametrize("data_dir", ["partitioned"], indirect=True)
def test_partitioned_and_single_file_inputs_produce_same_links(result, sample_dir):
    feedback, index, traces = (
        read_rows(sample_dir, name) for name in ("feedback", "trace_index", "traces")
    )
    brute_force.run_linker(feedback, index, traces, STREAM_BACKLOG_LIMITS, NOW)
    assert_same_rows(
        result,
        [
            {name: row[name] for name in ("feedback_id", *LINK_FIELDS)}
            for row in feedback
        ],
    )


def test_purge_matches_on_partition_column(spark, feedback, tmp_path):
    feedback_df = make_df(
        spark, [stored("a", pims="007"), stored("b", pims="008")], FEEDBACK_SCHEMA
    )
    feedback_df.write.partitionBy("pims").parquet(str(tmp_path / "export"))
    feedback.adopt(str(tmp_path / "export"))
    assert purge(spark, feedback.location, PurgeRule(pims="007")) == 1
    assert collect_by_key(feedback.read(), "feedback_id", "pims") == {"b": "008"}


def test_stream_reads_values_from_partitions_added_after_creation(spark, tmp_path):
    input_dir = tmp_path / "site_id=above the input" / "inbox"
    actual = {}
    input_dir.mkdir(parents=True)
    stream_df = stream_input(spark, str(input_dir), SUBMISSIONS_SCHEMA)
    users = dict(enumerate(["007", "a+b c/100%=", None]))
    submissions_df = make_df(
        spark,
        [make_submission(i, user_id=user) for i, user in users.items()],
        SUBMISSIONS_SCHEMA,
    )
    submissions_df.write.partitionBy("user_id").parquet(str(input_dir / "monday"))

    def collect_batch(batch) -> None:
        actual.update(collect_by_key(batch.rows, "submission_id", "user_id", "site_id"))

    start_micro_batch_query(
        stream_df, collect_batch, str(tmp_path / "checkpoint"), trigger_seconds=None
    ).awaitTermination()
    assert actual == {i: (user, None) for i, user in users.items()}


def test_rejects_input_with_missing_column(spark, feedback, tmp_path):
    write_file(
        tmp_path / "export.parquet", [stored("a")], drop_field(FEEDBACK_SCHEMA, "pims")
    )
    with pytest.raises(ValueError, match="lacks the columns pims"):
        read_input(spark, str(tmp_path / "export.parquet"), FEEDBACK_SCHEMA)
    with pytest.raises(ValueError, match="lacks the columns pims"):
        feedback.adopt(str(tmp_path / "export.parquet"))


def test_read_traces_keeps_columns_missing_from_older_files(spark, tmp_path):
    write_file(
        tmp_path / "a" / "old.parquet",
        [trace("old", "unsaid")],
        drop_field(TRACES_SCHEMA, "tracking_id"),
    )
    write_file(tmp_path / "b" / "new.parquet", [trace("new", "said")], TRACES_SCHEMA)
    assert collect_by_key(
        read_traces(spark, str(tmp_path)), "trace_id", "tracking_id"
    ) == {"old": None, "new": "said"}


def test_unparsable_body_is_quarantined_with_parse_error(spark, tmp_path):
    # The truncated body and the token are synthetic test data.
    request = make_submission(1, body='{"pims": "cut', auth_header="Bearer made-up")
    triage.triage_bodies(
        make_df(spark, [request], RAW_REQUESTS_SCHEMA), str(tmp_path / "requests")
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "requests" / "verdict=unparsable")
    )
    assert collect_by_key(quarantined_df, "body", "parse_error") == {
        request["body"]: "malformed"
    }
    assert "auth_header" not in quarantined_df.columns


def test_bloom_filter_uses_under_four_bytes_per_row(spark, tmp_path):
    triage.write_hash_bloom_filter(
        spark.range(200_000).selectExpr("sha2(string(id), 256) AS payload_hash"),
        str(tmp_path),
    )
    assert (
        0
        < sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 4 * 200_000
    )
