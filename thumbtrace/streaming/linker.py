"""The streaming linker, which indexes incoming traces and links unmatched feedback to them.

All state is in the feedback table and the trace index. The stream has no watermark, so late traces are never dropped.
"""

import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from thumbtrace.functions.times import current_time
from thumbtrace.operators.traces import select_index_columns, one_row_per_trace
from thumbtrace.plans.link_passes import LINK_COUNTS, LinkPassRunner
from thumbtrace.schemas import BIGINT, INT, LINKER_STAGES, STRING, TIMESTAMP, schema
from thumbtrace.settings import (
    LINKER_TRIGGER_SECONDS,
    STREAM_BACKLOG_LIMITS,
    BacklogLimits,
)
from thumbtrace.sources.journal import EventLogger
from thumbtrace.sources.scratch import Scratch
from thumbtrace.sources.tables import FeedbackTable, TraceIndex
from thumbtrace.streaming.micro_batches import MicroBatch, start_micro_batch_query

# Schema of the `microbatch_start`, `microbatch_success` and `microbatch_failed` events.
BATCH_METRICS_SCHEMA = schema(
    event=STRING,
    recorded_at=TIMESTAMP,
    label=STRING,
    batch_no=INT,
    **dict.fromkeys(
        ("batch_id", "input_row_count", "index_rows", *LINK_COUNTS, "unmatched_after"),
        BIGINT,
    ),
    **dict.fromkeys(("clamped_counts", "elapsed_ms", *LINKER_STAGES), BIGINT),
    error=STRING,
    traceback=STRING,
)


@contextmanager
def _record_duration(facts: dict, name: str) -> Iterator[None]:
    start_time = monotonic()
    try:
        yield
    finally:
        facts[name] = round((monotonic() - start_time) * 1000)


@dataclass(frozen=True)
class StreamingLinker:
    """A streaming job that links feedback to traces. Only one linker may write to an index at a time.

    `now` overrides the current time for replays. `count_index` adds the index row count to each batch's metrics, at
    the cost of an extra index scan.
    """

    spark: SparkSession
    feedback: str
    index: str
    checkpoint: str
    query_version: str = "v1"
    backlog: BacklogLimits = STREAM_BACKLOG_LIMITS
    journal: str | None = None
    now: datetime | None = None
    count_index: bool = False

    def start(
        self, traces: DataFrame, trigger_seconds: int | None = LINKER_TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start or resume on a trace stream with any supported schema. A new `query_version` reprocesses all of it."""
        FeedbackTable(self.spark, self.feedback).require()
        TraceIndex(self.spark, self.index).create()
        checkpoint = f"{self.checkpoint.rstrip('/')}/stream_query_{self.query_version}"
        return start_micro_batch_query(
            _select_index_columns(traces), self.process, checkpoint, trigger_seconds
        )

    def process(self, batch: MicroBatch) -> None:
        """Process one micro-batch of traces and log its row counts and timings. A failure terminates the query.

        If the traces have a `batch_no` column, the metrics include its maximum value.
        """
        event_logger = EventLogger(self.spark, self.journal)
        metrics = {"batch_id": batch.batch_id, "label": batch.label}
        try:
            with _record_duration(metrics, "elapsed_ms"), Scratch(
                self.spark
            ) as scratch:
                deduplicated_df, input_metrics = _deduplicate_traces(
                    batch.rows, scratch
                )
                metrics |= input_metrics
                event_logger.record("microbatch_start", **metrics)
                self._link(batch._replace(rows=deduplicated_df), metrics, scratch)
        except Exception as error:
            event_logger.record(
                "microbatch_failed",
                **metrics,
                error=str(error),
                traceback=traceback.format_exc(),
            )
            raise
        event_logger.record("microbatch_success", **metrics)

    def records(self) -> DataFrame:
        """Read the persisted events of all micro-batches."""
        return EventLogger(self.spark, self.journal).read(BATCH_METRICS_SCHEMA)

    def store_links(self, links: DataFrame, batch: MicroBatch) -> None:
        """Write the links from all four passes atomically, so that a replayed batch never sees a partial write."""
        FeedbackTable(self.spark, self.feedback).link(links, batch.label)

    def _link(self, batch: MicroBatch, facts: dict, scratch: Scratch) -> None:
        index = TraceIndex(self.spark, self.index)
        # Ignore links already written by this batch, so that a replay reports the same counts.
        unmatched_df = FeedbackTable(self.spark, self.feedback).unmatched(
            without_label=batch.label
        )
        runner = LinkPassRunner(
            unmatched_df, index, self.backlog, self.now or current_time(), scratch
        )
        with _record_duration(facts, "merge_index_ms"):
            index.merge(batch.rows, batch.label)
        with _record_duration(facts, "merge_feedback_trace_id_ms"):
            unmatched_before = runner.link_by_trace_id(batch.rows)
        with _record_duration(facts, "merge_feedback_tracking_id_ms"):
            runner.link_by_tracking_id()
        with _record_duration(facts, "reconcile_feedback_trace_id_ms"):
            runner.reconcile_by_trace_id()
        with _record_duration(facts, "reconcile_feedback_tracking_id_ms"):
            self.store_links(runner.reconcile_by_tracking_id(), batch)
        facts |= runner.counts()
        facts["unmatched_after"] = unmatched_before - sum(
            facts[name] for name in LINK_COUNTS
        )
        if self.count_index:
            facts["index_rows"] = index.read().count()


def _select_index_columns(traces: DataFrame) -> DataFrame:
    batch_no = (
        col("batch_no") if "batch_no" in traces.columns else lit(None).cast("int")
    )
    return select_index_columns(traces, batch_no.alias("batch_no"))


def _deduplicate_traces(traces: DataFrame, scratch: Scratch) -> tuple[DataFrame, dict]:
    """Return one row per trace id, along with the `input_row_count` and `batch_no` metrics.

    Rows with a null trace id are dropped, but still contribute to `batch_no`.
    """
    deduplicated_df = one_row_per_trace(
        _select_index_columns(traces),
        copies=count("trace_id"),
        batch_no=F.max("batch_no"),
    )
    metric_exprs = {
        "input_row_count": zeroifnull(F.sum("copies")),
        "batch_no": F.max("batch_no"),
    }
    materialized_df, metrics = scratch.keep_measured(deduplicated_df, **metric_exprs)
    return materialized_df.filter("trace_id IS NOT NULL"), metrics
