"""Batch jobs that keep the trace index up to date and link unmatched feedback. Existing links are never modified."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thumbtrace.functions.times import current_time
from thumbtrace.operators.linking import (
    find_links_by_trace_id,
    find_links_by_tracking_id,
)
from thumbtrace.operators.reconciliation import (
    is_recent,
    lookback_start,
    select_new_links,
    sweep_to_convergence,
)
from thumbtrace.operators.traces import (
    merge_trace_batches,
    normalize,
    one_row_per_trace,
)
from thumbtrace.plans.link_passes import LinkPassRunner
from thumbtrace.schemas import FEEDBACK_KEY_COLUMNS, LINK_FIELDS
from thumbtrace.settings import SWEEP_BACKLOG_LIMITS, BacklogLimits
from thumbtrace.sources.journal import EventLogger
from thumbtrace.sources.scratch import Scratch
from thumbtrace.sources.tables import FeedbackTable, TraceIndex


def sweep(
    spark: SparkSession,
    feedback_path: str,
    index_path: str,
    backlog: BacklogLimits = SWEEP_BACKLOG_LIMITS,
    now: datetime | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Reconcile the unmatched backlog against the index, by trace id and then by tracking id. Returns the new links.

    Run this job periodically: an idle stream reconciles nothing, and an active one covers only the last week.
    """
    feedback_table, index_table = _open_tables(spark, feedback_path, index_path)
    event_logger = EventLogger(spark, journal)
    now = now or current_time()
    table_paths = {"feedback_table": feedback_path, "index_table": index_path}
    event_logger.record("reconcile_sweep_start", **table_paths, **vars(backlog))
    with Scratch(spark) as scratch:
        unmatched = feedback_table.unmatched(
            since=lookback_start(backlog.lookback_hours, now)
        )
        runner = LinkPassRunner(unmatched, index_table, backlog, now, scratch)
        runner.reconcile_by_trace_id()
        links = feedback_table.link(runner.reconcile_by_tracking_id())
    event_logger.record("reconcile_sweep_complete", **table_paths, **runner.counts())
    return links


def sweep_until_stable(
    spark: SparkSession,
    feedback_path: str,
    index_path: str,
    backlog: BacklogLimits = SWEEP_BACKLOG_LIMITS,
    now: datetime | None = None,
) -> DataFrame:
    """Repeat a capped sweep until it produces no new links.

    Returns each backlog row with its final link columns, the `sweep_no` that linked it, and a `starved` flag.
    Starved rows indicate that the cap is too low.
    """
    feedback_table, index_table = _open_tables(spark, feedback_path, index_path)
    lookback_args = backlog.lookback_hours, now or current_time()
    unmatched = feedback_table.unmatched(since=lookback_start(*lookback_args)).filter(
        is_recent(*lookback_args)
    )
    sweep_results = sweep_to_convergence(
        unmatched, index_table.read(), backlog.max_rows, Scratch(spark)
    )
    feedback_table.link(select_new_links(sweep_results))
    return sweep_results.join(feedback_table.read(), list(FEEDBACK_KEY_COLUMNS)).select(
        "feedback_id", "sweep_no", "starved", *LINK_FIELDS
    )


def index_traces(traces: DataFrame, index_path: str) -> None:
    """Upsert a trace log into the index, creating it if needed. The latest `batch_no` takes precedence for each trace."""
    table = TraceIndex(traces.sparkSession, index_path)
    table.create()
    if table.has_bulk_rows():
        table.rewrite(lambda df: merge_trace_batches(df, traces))
    else:
        table.upsert(merge_trace_batches(None, traces))


def rebuild_index(archive: DataFrame, traces: DataFrame, index_path: str) -> None:
    """Rebuild the index from the archived and current trace logs. The current log takes precedence."""
    TraceIndex(traces.sparkSession, index_path).replace(
        merge_trace_batches(normalize(archive), traces)
    )


def link_delivered_traces(trace_batch: DataFrame, feedback_path: str) -> DataFrame:
    """Link unmatched feedback of any age whose submitted trace id is in `trace_batch`. Returns the new links."""
    table = FeedbackTable(trace_batch.sparkSession, feedback_path).require()
    return table.link(find_links_by_trace_id(table.unmatched(), trace_batch))


def link_delivered_conversations(
    trace_batch: DataFrame, feedback_path: str, index_path: str
) -> DataFrame:
    """Link unmatched feedback of any age whose conversation is in an already indexed batch. Returns the new links."""
    feedback_table, index_table = _open_tables(
        trace_batch.sparkSession, feedback_path, index_path
    )
    conversation_traces = index_table.matching(
        one_row_per_trace(normalize(trace_batch)), "tracking_id"
    )
    return feedback_table.link(
        find_links_by_tracking_id(feedback_table.unmatched(), conversation_traces)
    )


def _open_tables(
    spark: SparkSession, feedback_path: str, index_path: str
) -> tuple[FeedbackTable, TraceIndex]:
    return (
        FeedbackTable(spark, feedback_path).require(),
        TraceIndex(spark, index_path).require(),
    )
