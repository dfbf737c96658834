"""Queries that run the ingest job end to end in different configurations."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thumbtrace.functions.times import time_before
from thumbtrace.plans.ingest import IngestJob
from thumbtrace.queries.dataset import Dataset
from thumbtrace.queries.requests import ALL_CHECKS
from thumbtrace.reports.traffic import count_outcomes, daily_counters
from thumbtrace.settings import STRICT, WARN

_STATUS_COLUMNS = ("submission_id", "status_code", "error", "details")
RESPONSE_COLUMNS = (
    *_STATUS_COLUMNS,
    "retry_after",
    "feedback_id",
    "link_mode",
    "was_duplicate",
)
# Cutoff times for the scheduled runs. A final run ingests the remaining submissions.
SCHEDULE = tuple(datetime(2026, 3, day, tzinfo=timezone.utc) for day in (27, 29, 31))


def build_ingest_job(data: Dataset, **settings) -> IngestJob:
    """Build an ingest job that writes to the dataset's feedback copy and, by default, links against its trace log."""
    settings = {"traces": data.path("traces"), **settings}
    return IngestJob(
        data.spark,
        data.feedback_copy.location,
        data.scratch.path("outcomes"),
        **settings
    )


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw requests with the default settings and return the response to each."""
    data = Dataset(spark, data_dir)
    job = build_ingest_job(data)
    job.run(data.raw_requests)
    return job.outcome_table.read().select(*RESPONSE_COLUMNS)


def ingest_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the typed submissions with the default settings and return the full feedback table."""
    data = Dataset(spark, data_dir)
    build_ingest_job(data).run(data.submissions)
    return data.feedback_copy.read()


def ingest_warn_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the submissions with all id checks in warn mode and return the responses with their warnings."""
    outcomes = _outcomes_with_checks(Dataset(spark, data_dir), WARN)
    return outcomes.select(*_STATUS_COLUMNS, "warnings", "feedback_id", "was_duplicate")


def ingest_strict_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the submissions with all id checks in strict mode and return the responses."""
    return _outcomes_with_checks(Dataset(spark, data_dir), STRICT).select(
        *RESPONSE_COLUMNS
    )


def ingest_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a growing set of submissions in four incremental runs and return each response with its run number."""
    data = Dataset(spark, data_dir)
    submissions = data.submission_deliveries.drop("batch_no")
    for cutoff in SCHEDULE:
        build_ingest_job(data).run(
            submissions.filter(col("received_at") < time_before(cutoff, 0))
        )
    job = build_ingest_job(data)
    job.run(submissions)
    return job.outcome_table.read().select(
        RESPONSE_COLUMNS[0], "run_no", *RESPONSE_COLUMNS[1:]
    )


def backfill_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill submissions without quotas or a trace log and return the appended rows, which a sweep can link later."""
    data = Dataset(spark, data_dir)
    build_ingest_job(data, traces=None, quotas=None).run(data.submissions)
    return data.feedback_copy.appended()


def outcome_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service counters after ingesting the submissions with all id checks in warn mode."""
    return count_outcomes(_outcomes_with_checks(Dataset(spark, data_dir), WARN))


def stored_outcome_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative service counters from the outcomes stored by a strict-mode ingest."""
    return daily_counters(_outcomes_with_checks(Dataset(spark, data_dir), STRICT))


def _outcomes_with_checks(data: Dataset, mode: str) -> DataFrame:
    job = build_ingest_job(
        data, policies=replace(ALL_CHECKS, trace_mode=mode, tracking_mode=mode)
    )
    job.run(data.submissions)
    return job.outcome_table.read()
