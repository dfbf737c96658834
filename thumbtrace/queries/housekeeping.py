"""Queries that provision, purge and export the stored tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from thumbtrace.functions.outcomes import ACCEPTED
from thumbtrace.functions.times import utc_date
from thumbtrace.operators import purging
from thumbtrace.plans.provision import create_tables, register_tables
from thumbtrace.plans.publish import DailyExport, publish_rated_calls
from thumbtrace.plans.purge import purge, process_purge_queue
from thumbtrace.plans.repair import sweep
from thumbtrace.queries.dataset import Dataset
from thumbtrace.queries.ingestion import build_ingest_job
from thumbtrace.reports.integrity import profile_columns, find_orphaned_index_rows
from thumbtrace.schemas import NO_MATCH
from thumbtrace.settings import PurgeRule

RETENTION_RULE = PurgeRule(retention_days=30)
# Matches feedback submitted by the shared kiosk account with the default tracking id.
KIOSK_DEFAULTS_RULE = PurgeRule(
    user_id="user-kiosk", tracking_id="track-000000000000", pims=""
)
# Example downstream query that needs only the feedback table's catalog name.
LINKS_PER_SYSTEM = """
    SELECT :stage_no AS stage_no, pims, link_mode, count(*) AS feedback_rows,
           count(DISTINCT link_target_trace_id) AS linked_traces,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM IDENTIFIER(:name) GROUP BY pims, link_mode"""


def provision_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both tables, rerun creation to exercise idempotency, and profile the stored columns."""
    data = Dataset(spark, data_dir)
    table_paths = data.scratch.path("feedback"), data.scratch.path("trace_index")
    feedback_table, index_table = create_tables(spark, *table_paths)
    feedback_table.append(data.feedback)
    index_table.append(data.trace_index)
    feedback_table, index_table = create_tables(spark, *table_paths)
    return profile_columns(feedback_table.read(), "feedback").union(
        profile_columns(index_table.read(), "trace_index")
    )


def feedback_by_catalog_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and query feedback by catalog name before and after a backfill, a sweep and a purge."""
    data = Dataset(spark, data_dir)
    feedback_path = data.feedback_copy.location
    index_path = data.index_copy.location
    view_names = [f"{table}_{uuid4().hex}" for table in ("feedback", "trace_index")]

    def snapshot_link_stats(stage_no: int) -> DataFrame:
        return data.scratch.keep(
            spark.sql(LINKS_PER_SYSTEM, {"stage_no": stage_no, "name": view_names[0]})
        )

    try:
        register_tables(spark, feedback_path, index_path, *view_names)
        snapshots = snapshot_link_stats(0)
        build_ingest_job(data, traces=None, quotas=None).run(data.submissions)
        snapshots = snapshots.union(snapshot_link_stats(1))
        sweep(spark, feedback_path, index_path, now=data.as_of)
        snapshots = snapshots.union(snapshot_link_stats(2))
        purge(spark, feedback_path, RETENTION_RULE, now=data.as_of)
        return snapshots.union(snapshot_link_stats(3))
    finally:
        for view_name in view_names:
            spark.sql(f"DROP VIEW IF EXISTS {view_name}")


def purge_by_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feedback table after deleting rows ingested more than 30 days ago."""
    return _feedback_after_purge(Dataset(spark, data_dir), RETENTION_RULE)


def purge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feedback table after deleting one user's rows in one conversation."""
    return _feedback_after_purge(Dataset(spark, data_dir), KIOSK_DEFAULTS_RULE)


def purge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that the retention purge would delete."""
    data = Dataset(spark, data_dir)
    expired_feedback = data.feedback.filter(
        purging.matches_rule(RETENTION_RULE, data.as_of)
    )
    return expired_feedback.select("feedback_id", "ingested_at", *purging.SCOPE_COLUMNS)


def purge_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the purge queue and return each deleted row with the request that deleted it."""
    data = Dataset(spark, data_dir)
    report = process_purge_queue(
        data.purge_requests,
        data.feedback_copy.location,
        data.scratch.path("purges"),
        data.as_of,
    )
    return report.deleted


def purge_rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw requests, process the purge queue, and return each rejected request with any remaining payload."""
    data = Dataset(spark, data_dir)
    job = build_ingest_job(data)
    job.run(data.raw_requests)
    process_purge_queue(
        data.purge_requests,
        job.feedback,
        data.scratch.path("purges"),
        data.as_of,
        outcomes=job.outcomes,
    )
    rejected = job.outcome_table.read().filter(col("status_code") != ACCEPTED)
    return rejected.selectExpr(
        "submission_id", "status_code", "error", "purge_id", "rejected_payload AS body"
    )


def purge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each purge request would delete."""
    data = Dataset(spark, data_dir)
    return purging.preview_purge(data.feedback, data.purge_requests, data.as_of)


def purge_index_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indexed traces that the purge queue would orphan by deleting all feedback for their conversation."""
    data = Dataset(spark, data_dir)
    deletions = purging.find_deletions(data.feedback, data.purge_requests, data.as_of)
    return find_orphaned_index_rows(data.feedback, deletions, data.trace_index)


def feedback_with_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish linked feedback joined to the model call that it rates."""
    data = Dataset(spark, data_dir)
    return spark.read.parquet(
        publish_rated_calls(
            data.feedback, data.traces, data.scratch.path("rated_calls")
        )
    )


def feedback_by_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export feedback partitioned by ingest date, overwrite the latest partition, and summarize the export by date."""
    data = Dataset(spark, data_dir)
    export = DailyExport(data.feedback, data.scratch.path("exports"))
    ingest_date = utc_date("ingested_at")
    export.rewrite(
        data.feedback.filter(
            ingest_date == data.feedback.select(F.max(ingest_date)).scalar()
        )
    )
    return (
        export.read()
        .groupBy("ingest_date")
        .agg(
            count("*").alias("feedback_rows"),
            count_if(col("link_mode") == NO_MATCH).alias("unmatched_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def _feedback_after_purge(data: Dataset, rule: PurgeRule) -> DataFrame:
    purge(
        data.spark,
        data.feedback_copy.location,
        rule,
        now=data.as_of,
        journal=data.scratch.path("journal"),
    )
    return data.feedback_copy.read()
