"""Audit queries for the stored tables, the trace log and the service logs."""

from pyspark.sql import DataFrame, SparkSession

from thumbtrace.operators.traces import merge_trace_batches, normalize
from thumbtrace.queries.dataset import Dataset
from thumbtrace.reports import integrity, links, service_logs, trace_log
from thumbtrace.settings import LINKER_TRIGGER_SECONDS, SWEEP_BACKLOG_LIMITS

RETRY_GAP_SECONDS = 60
HOT_TRACKING_SHARE = 0.002


def feedback_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored feedback with a modified payload or an inconsistent or dangling link."""
    dataset = Dataset(spark, data_dir)
    return integrity.audit_feedback(
        dataset.feedback, [dataset.trace_index, dataset.traces, dataset.trace_archive]
    )


def changed_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retries that bypassed deduplication because their request id or timestamp changed."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_undetected_retries(
        dataset.feedback, RETRY_GAP_SECONDS, dataset.scratch
    )


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traces that differ between the index and the trace log."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_index_drift(dataset.trace_index, dataset.traces)


def unmatched_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unmatched feedback row has no link."""
    dataset = Dataset(spark, data_dir)
    tables = (
        dataset.feedback,
        dataset.trace_index,
        dataset.traces,
        dataset.trace_archive,
    )
    return links.diagnose_unmatched(
        *tables, SWEEP_BACKLOG_LIMITS.lookback_hours, dataset.as_of
    )


def stale_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracking id links that would resolve differently once the trace log is indexed."""
    dataset = Dataset(spark, data_dir)
    return links.find_stale_links(
        dataset.feedback, merge_trace_batches(dataset.trace_index, dataset.traces)
    )


def tracking_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trace fields supply the tracking id and how often they conflict."""
    return trace_log.tracking_sources(Dataset(spark, data_dir).traces)


def trace_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trace arrival lag by day."""
    dataset = Dataset(spark, data_dir)
    return trace_log.arrival_lag(dataset.traces, dataset.scratch)


def hot_tracking_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracking ids shared by so many traces that the latest trace is not a meaningful match."""
    return trace_log.frequent_tracking_ids(
        Dataset(spark, data_dir).traces, HOT_TRACKING_SHARE
    )


def tracking_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracking ids that belong to the same conversation, based on shared traces."""
    dataset = Dataset(spark, data_dir)
    return trace_log.conversation_groups(
        normalize(dataset.traces).unionByName(dataset.trace_index), dataset.scratch
    )


def request_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the service log entries for each correlation id."""
    return service_logs.request_histories(Dataset(spark, data_dir).service_logs)


def approx_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the service's daily latency percentiles and error counts per path."""
    return service_logs.request_latency(Dataset(spark, data_dir).service_logs)


def linker_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, unfinished, slow and healthy micro-batches from the linker's log."""
    return service_logs.linker_health(
        Dataset(spark, data_dir).service_logs, LINKER_TRIGGER_SECONDS
    )
