"""Tests for the streaming linker and reconciliation sweep: row limits, replays, query versions and trace schemas."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    collect_by_key,
    make_df,
    read_rows,
    read_journal_records,
    collect_rows,
    stored,
    trace,
    write_file,
)
from thumbtrace.operators import linking
from thumbtrace.operators.traces import normalize
from thumbtrace.plans.repair import sweep, sweep_until_stable
from thumbtrace.schemas import (
    FEEDBACK_SCHEMA,
    LINKER_STAGES,
    TRACE_INDEX_SCHEMA,
    TRACES_SCHEMA,
)
from thumbtrace.settings import BacklogLimits
from thumbtrace.sources.inputs import stream_traces
from thumbtrace.sources.scratch import Scratch
from thumbtrace.streaming.linker import StreamingLinker
from thumbtrace.streaming.micro_batches import MicroBatch


@pytest.fixture
def linker(spark, feedback, index, tmp_path) -> StreamingLinker:
    locations = feedback.location, index.location, str(tmp_path / "checkpoint")
    return StreamingLinker(
        spark, *locations, journal=str(tmp_path / "journal"), now=NOW
    )


@pytest.fixture
def hostile_tables(feedback, index, hostile_dir) -> tuple[list[dict], list[dict]]:
    """Load edge-case data into the feedback and trace index tables and return their rows."""
    feedback.adopt(f"{hostile_dir}/feedback.parquet")
    index.adopt(f"{hostile_dir}/trace_index.parquet")
    return read_rows(hostile_dir, "feedback"), read_rows(hostile_dir, "trace_index")


@pytest.mark.parametrize("delivered", [0, 12])
def test_batch_reconciliation_respects_row_limit(
    spark, linker, feedback, hostile_tables, hostile_dir, delivered
):
    feedback_rows, index_rows = hostile_tables
    traces = [
        row | {"batch_no": 1}
        for row in [trace(None), *read_rows(hostile_dir, "traces")[:delivered]]
    ]
    limits = BacklogLimits(lookback_hours=168, max_rows=25)

    replace(linker, backlog=limits).process(
        MicroBatch(normalize(make_df(spark, traces, TRACES_SCHEMA)), 0, "only")
    )

    (batch,) = brute_force.run_linker(feedback_rows, index_rows, traces, limits, NOW)
    assert all(batch["passes"][2:])
    assert_same_rows(collect_rows(feedback.read()), feedback_rows)


def test_sweep_processes_oldest_rows_first(
    spark, feedback, index, hostile_tables, tmp_path
):
    feedback_rows, index_rows = hostile_tables
    limits = BacklogLimits(lookback_hours=48, max_rows=15)

    sweep(
        spark,
        feedback.location,
        index.location,
        limits,
        NOW,
        journal=str(tmp_path / "journal"),
    )

    link_counts = [
        len(rows)
        for rows in brute_force.reconcile_links(feedback_rows, index_rows, limits, NOW)
    ]
    start, end = read_journal_records(tmp_path / "journal")
    assert (start["event"], start["lookback_hours"], start["max_rows"]) == (
        "reconcile_sweep_start",
        48,
        15,
    )
    assert (end["event"], end["feedback_table"]) == (
        "reconcile_sweep_complete",
        feedback.location,
    )
    assert (
        all(link_counts)
        and [end["reconciled_by_trace_id"], end["reconciled_by_tracking_id"]]
        == link_counts
    )
    assert_same_rows(collect_rows(feedback.read()), feedback_rows)
    assert_same_rows(collect_rows(index.read()), index_rows)


def test_backlog_write_count_is_independent_of_sweep_count(
    spark, feedback, index, monkeypatch
):
    by_trace = {"trace_id": "t"}
    by_tracking = {"tracking_id": "known"}
    join_keys = {
        "t": by_trace,
        "c": by_tracking,
        "b": by_trace | by_tracking,
        "-": {"trace_id": "lost"},
    }
    feedback_rows = [
        stored(f"{i:02}", i, **join_keys[kind])
        for i, kind in enumerate("-tcb-ctbttcbc-bc")
    ]
    feedback_rows = [
        dict.fromkeys(FEEDBACK_SCHEMA.names) | row for row in feedback_rows
    ]
    index_rows = [trace("t", "known")]
    writes = []
    original_keep = Scratch.keep
    feedback.append(make_df(spark, feedback_rows, FEEDBACK_SCHEMA))
    index.append(make_df(spark, index_rows, TRACE_INDEX_SCHEMA))
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: writes.append(scratch.spark) or original_keep(scratch, df),
    )

    result_df = sweep_until_stable(
        spark, feedback.location, index.location, BacklogLimits(48, 3), NOW
    )

    expected = dict.fromkeys(row["feedback_id"] for row in feedback_rows)
    for sweep_no in count(1):
        if not (
            linked := sum(
                brute_force.reconcile_links(
                    feedback_rows, index_rows, BacklogLimits(48, 3), NOW
                ),
                [],
            )
        ):
            break
        expected |= {row["feedback_id"]: sweep_no for row in linked}
    assert sweep_no > 5 and writes.count(spark) == 3
    assert collect_by_key(result_df, "feedback_id", "sweep_no") == expected
    assert_same_rows(collect_rows(feedback.read()), feedback_rows)


def test_match_count_overflow_is_clamped_and_reported(
    spark, linker, feedback, monkeypatch
):
    assert (
        spark.range(1).select(linking.clamp_match_count(lit(2**31))).first()[0]
        == 2**31 - 1
    )
    monkeypatch.setattr(linking, "MAX_MATCH_COUNT", 50_000)
    feedback.append(
        make_df(
            spark, [stored("a"), stored("b", tracking_id="track-0")], FEEDBACK_SCHEMA
        )
    )
    traces_df = spark.range(50_003).selectExpr(
        "string(id) AS trace_id",
        "if(id = 0, 'track-0', 'track-1') AS tracking_id",
        "timestamp(id) AS request_time",
    )
    linker.process(MicroBatch(traces_df, 0, "only"))
    assert collect_by_key(feedback.read(), "feedback_id", "link_match_count") == {
        "a": 50_000,
        "b": 1,
    }
    assert (
        collect_by_key(linker.records(), "event", "clamped_counts")[
            "microbatch_success"
        ]
        == 1
    )


def test_stream_defined_on_empty_directory_reads_mixed_schemas(
    spark, linker, index, tmp_path
):
    source_dir = tmp_path / "traces"
    source_dir.mkdir()
    traces_df = stream_traces(spark, str(source_dir))
    tags_schema = StructType(
        [TRACES_SCHEMA[name] for name in ("trace_id", "tags", "request_time")]
    )
    column_schema = StructType(
        [TRACES_SCHEMA[name] for name in ("trace_id", "tracking_id", "request_time")]
    )
    write_file(
        source_dir / "batch_no=6" / "old.parquet",
        [trace("t1", "from-tags")],
        tags_schema,
    )
    write_file(
        source_dir / "batch_no=7" / "new.parquet",
        [trace("t2", "from-column")],
        column_schema,
    )

    linker.start(traces_df, trigger_seconds=None).awaitTermination()

    assert collect_by_key(index.read(), "trace_id", "tracking_id") == {
        "t1": "from-tags",
        "t2": "from-column",
    }
    _, success = read_journal_records(tmp_path / "journal")
    assert (
        success["batch_no"] == 7
        and 0 < sum(success[stage] for stage in LINKER_STAGES) <= success["elapsed_ms"]
    )


def test_linker_ignores_source_file_deleted_before_read(spark, linker, index, tmp_path):
    class FileDeletingLinker(StreamingLinker):
        def process(self, batch) -> None:
            (tmp_path / "traces" / "expiring.parquet").unlink()
            super().process(batch)

    for name in ("expiring", "staying"):
        write_file(
            tmp_path / "traces" / f"{name}.parquet", [trace(name)], TRACES_SCHEMA
        )
    FileDeletingLinker(**vars(linker)).start(
        stream_traces(spark, str(tmp_path / "traces")), None
    ).awaitTermination()
    assert list(collect_by_key(index.read(), "trace_id", "tracking_id")) == ["staying"]


def test_traces_are_indexed_when_backlog_is_empty(spark, linker, index):
    linker.process(
        MicroBatch(
            normalize(make_df(spark, [trace("t", "track-1")], TRACES_SCHEMA)), 0, "only"
        )
    )
    assert collect_by_key(index.read(), "trace_id", "tracking_id") == {"t": "track-1"}
    assert (
        collect_by_key(linker.records(), "event", "unmatched_after")[
            "microbatch_success"
        ]
        == 0
    )


def test_replay_and_new_query_version_preserve_links(spark, linker, feedback, tmp_path):
    class FailAfterWriteLinker(StreamingLinker):
        def store_links(self, links, batch) -> None:
            super().store_links(links, batch)
            raise OSError("crashed before the checkpoint")

    def run(job: StreamingLinker) -> None:
        job.start(
            stream_traces(spark, str(tmp_path / "traces")), trigger_seconds=None
        ).awaitTermination()

    feedback.append(
        make_df(
            spark, [stored("a"), stored("b", tracking_id="track-2")], FEEDBACK_SCHEMA
        )
    )
    write_file(
        tmp_path / "traces" / "first.parquet",
        [trace("old", "track-1")] * 2,
        TRACES_SCHEMA,
    )
    with pytest.raises(StreamingQueryException, match="crashed"):
        run(FailAfterWriteLinker(**vars(linker)))
    run(linker)
    write_file(
        tmp_path / "traces" / "second.parquet",
        [trace("new", "track-1", 9)],
        TRACES_SCHEMA,
    )
    run(replace(linker, query_version="v2"))

    assert collect_by_key(feedback.read(), "feedback_id", "link_target_trace_id") == {
        "a": "old",
        "b": None,
    }
    assert {path.name for path in (tmp_path / "checkpoint").iterdir()} == {
        "stream_query_v1",
        "stream_query_v2",
    }
    journal_df = linker.records().orderBy("recorded_at")
    assert journal_df.select(
        "event", "input_row_count", "linked_by_tracking_id", "unmatched_after"
    ).collect() == [
        ("microbatch_start", 2, None, None),
        ("microbatch_failed", 2, None, None),
        ("microbatch_start", 2, None, None),
        ("microbatch_success", 2, 1, 1),
        ("microbatch_start", 3, None, None),
        ("microbatch_success", 3, 0, 1),
    ]


def test_linker_reads_traces_from_catalog_table(spark, linker, feedback):
    feedback.append(make_df(spark, [stored("a")], FEEDBACK_SCHEMA))
    make_df(spark, [trace("t", "track-1")], TRACES_SCHEMA).write.saveAsTable(
        "trace_log"
    )
    linker.start(
        stream_traces(spark, "default.trace_log"), trigger_seconds=None
    ).awaitTermination()
    assert collect_by_key(feedback.read(), "feedback_id", "link_target_trace_id") == {
        "a": "t"
    }


@pytest.mark.parametrize(
    ("missing", "expected"),
    [
        ((), "column"),
        (("tracking_id",), "tag"),
        (("tracking_id", "tags"), "metadata"),
        (("tracking_id", "tags", "trace_metadata"), None),
    ],
)
def test_tracking_id_falls_back_when_source_columns_are_missing(
    spark, missing, expected
):
    trace_row = trace(
        "t",
        "column",
        tags={"tracking_id": "tag"},
        trace_metadata={"tracking_id": "metadata"},
    )
    traces_df = make_df(spark, [trace_row, trace(None)], TRACES_SCHEMA).drop(*missing)
    assert collect_rows(normalize(traces_df)) == [
        {"trace_id": "t", "tracking_id": expected, "request_time": at(0)}
    ]
