"""Batch queries that maintain the trace index and link feedback to traces."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from thumbtrace.operators import traces
from thumbtrace.operators.linking import link_at_ingest, tracking_link_mode, unmatched
from thumbtrace.operators.preceding import get_recent_traces
from thumbtrace.operators.reconciliation import get_backlog_queues, is_recent
from thumbtrace.plans import repair
from thumbtrace.queries.dataset import Dataset
from thumbtrace.schemas import LINK_FIELDS
from thumbtrace.settings import (
    STREAM_BACKLOG_LIMITS,
    SWEEP_BACKLOG_LIMITS,
    NO_BACKLOG_LIMITS,
    BacklogLimits,
)

LINK_WINDOW_SECONDS = 3600
LINK_MAX_CANDIDATES = 5


def normalize_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged trace's id, tracking id (resolved from whichever field the client used) and request time."""
    return traces.normalize(Dataset(spark, data_dir).traces)


def normalize_archive_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the archive, which has fewer columns and string timestamps, to the trace index schema."""
    return traces.normalize(Dataset(spark, data_dir).trace_archive)


def upsert_trace_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all trace log batches into the trace index and return the updated index."""
    data = Dataset(spark, data_dir)
    repair.index_traces(data.traces, data.index_copy.location)
    return data.index_copy.read()


def tracking_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate trace and link mode for each indexed tracking id."""
    candidates = traces.tracking_candidates(Dataset(spark, data_dir).trace_index)
    return candidates.withColumn("link_mode", tracking_link_mode(col("match_count")))


def link_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trace that each submission would be linked to at ingest, with the link mode and reason."""
    data = Dataset(spark, data_dir)
    submissions = data.submissions.select("submission_id", "trace_id", "tracking_id")
    return link_at_ingest(submissions, traces.TraceLookups.of(data.traces)).selectExpr(
        "submission_id",
        "link_mode",
        "link_target_trace_id",
        "int(NULL) AS link_window_seconds",
        "link_match_count",
        "link_reason",
    )


def relink_by_trace_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched feedback whose submitted trace id is in the trace log and return the new links."""
    data = Dataset(spark, data_dir)
    return repair.link_delivered_traces(
        data.traces, data.feedback_copy.location
    ).select("feedback_id", *LINK_FIELDS)


def relink_by_tracking_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the trace log, link unmatched feedback whose tracking id is in the latest batch, and return the links."""
    data = Dataset(spark, data_dir)
    repair.index_traces(data.traces, data.index_copy.location)
    latest_batch = data.traces.filter(
        col("batch_no") == data.traces.select(F.max("batch_no")).first()[0]
    )
    links = repair.link_delivered_conversations(
        latest_batch, data.feedback_copy.location, data.index_copy.location
    )
    return links.select("feedback_id", *LINK_FIELDS)


def unmatched_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queues of unmatched feedback, one per join key, that the streaming linker would reconcile next."""
    data = Dataset(spark, data_dir)
    recent_unmatched = unmatched(data.feedback).filter(
        is_recent(STREAM_BACKLOG_LIMITS.lookback_hours, data.as_of)
    )
    return get_backlog_queues(
        recent_unmatched, STREAM_BACKLOG_LIMITS.max_rows, data.scratch
    )


def reconcile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one reconciliation sweep with the default limits and return the link fields of every feedback row."""
    data = Dataset(spark, data_dir)
    log_path = data.scratch.path("journal")
    repair.sweep(
        spark,
        data.feedback_copy.location,
        data.index_copy.location,
        now=data.as_of,
        journal=log_path,
    )
    return data.feedback_copy.read().select("feedback_id", *LINK_FIELDS)


def reconcile_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sweeps until convergence, with a row limit of half the initial backlog.

    The result shows which sweep linked each row and which rows were starved by the limit.
    """
    data = Dataset(spark, data_dir)
    lookback_hours = SWEEP_BACKLOG_LIMITS.lookback_hours
    max_rows = ceil(
        unmatched(data.feedback).filter(is_recent(lookback_hours, data.as_of)).count()
        / 2
    )
    table_paths = data.feedback_copy.location, data.index_copy.location
    return repair.sweep_until_stable(
        spark, *table_paths, BacklogLimits(lookback_hours, max_rows), data.as_of
    )


def rebuild_index_and_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost index from the archive and trace log, sweep without backlog limits, and return the new links."""
    data = Dataset(spark, data_dir)
    index_path = data.scratch.path("trace_index")
    repair.rebuild_index(data.trace_archive, data.traces, index_path)
    links = repair.sweep(
        spark, data.feedback_copy.location, index_path, NO_BACKLOG_LIMITS
    )
    return links.select("feedback_id", *LINK_FIELDS)


def windowed_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feedback row, return the five latest traces in its conversation from the preceding hour."""
    data = Dataset(spark, data_dir)
    return get_recent_traces(
        data.feedback,
        data.trace_index,
        LINK_WINDOW_SECONDS,
        LINK_MAX_CANDIDATES,
        data.scratch,
    )
