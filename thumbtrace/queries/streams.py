"""Queries that run the streaming jobs on a replay of the exported tables, one micro-batch per input batch."""

from dataclasses import replace
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thumbtrace import schemas
from thumbtrace.functions.text import null_if_empty
from thumbtrace.operators.admission import hash_auth_tokens
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.plans.link_passes import LINK_COUNTS
from thumbtrace.plans.provision import create_tables
from thumbtrace.plans.purge import purge
from thumbtrace.plans.repair import sweep
from thumbtrace.queries.dataset import Dataset
from thumbtrace.queries.housekeeping import RETENTION_RULE
from thumbtrace.queries.ingestion import RESPONSE_COLUMNS, build_ingest_job
from thumbtrace.schemas import LINK_FIELDS
from thumbtrace.settings import NO_BACKLOG_LIMITS, RateLimits
from thumbtrace.sources.inputs import repartition_for_parallelism
from thumbtrace.sources.replay import StreamReplay, running
from thumbtrace.sources.tables import UpsertTable, Table
from thumbtrace.streaming import intake
from thumbtrace.streaming.linker import StreamingLinker
from thumbtrace.streaming.micro_batches import MicroBatch
from thumbtrace.streaming.trace_views import ConfirmedClaimsView, TraceCandidatesView

# Number of replay batches for tables that have no batch numbers of their own.
NUM_BATCHES = 3
# Trace log columns that no stream reads, so they can be dropped before replay.
_CALL_DETAIL_COLUMNS = ("response_preview", "trace_state", "execution_duration_ms")


class CrashingLinker(StreamingLinker):
    """Linker for recovery tests that injects a worst-case failure between the index write and the feedback write."""

    MESSAGE = "recovery drill: failing before the feedback write"

    def store_links(self, links: DataFrame, batch: MicroBatch) -> None:
        raise RuntimeError(self.MESSAGE)


def link_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linker on each batch of the trace log and return the resulting link for every feedback row."""
    data = Dataset(spark, data_dir)
    _build_trace_replay(data).run(_build_linker(data).start)
    return data.feedback_copy.read().select("feedback_id", *LINK_FIELDS)


def link_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop, crash and resume the linker to test recovery, and return each new link with the batch that created it."""
    data = Dataset(spark, data_dir)
    replay = _build_trace_replay(data)
    linker = _build_linker(data)
    replay.step(linker.start)
    try:
        replay.step(CrashingLinker(**vars(linker)).start)
    except StreamingQueryException as exc:
        if CrashingLinker.MESSAGE not in str(exc):
            raise
    replay.run(linker.start)

    links = skew_safe_join(
        data.feedback_copy.recent_links(), _successful_batches(linker), "label"
    )
    return links.select("feedback_id", "batch_no", *LINK_FIELDS)


def microbatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linker and return the input and change counts that its journal records for each micro-batch."""
    data = Dataset(spark, data_dir)
    replay = _build_trace_replay(data)
    linker = replace(_build_linker(data), count_index=True)
    replay.run(linker.start)
    batches = _successful_batches(linker)
    return batches.select(
        "batch_no", "input_row_count", "index_rows", *LINK_COUNTS, "unmatched_after"
    )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw requests as a stream and return the rows appended to the feedback table."""
    data = Dataset(spark, data_dir)
    job = build_ingest_job(data)
    checkpoint = data.scratch.path("checkpoint")
    replay = StreamReplay.in_arrival_order(
        hash_auth_tokens(data.raw_requests), NUM_BATCHES, data.scratch.path("requests")
    )
    replay.run_with_restart(
        partial(intake.start_ingest, fixed_traces=True), job, checkpoint
    )
    return data.feedback_copy.appended()


def ingest_stream_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest submissions in delivery order, including late arrivals, and return each response and effective time."""
    data = Dataset(spark, data_dir)
    job = build_ingest_job(data, journal=data.scratch.path("journal"))
    checkpoint = data.scratch.path("checkpoint")
    deliveries = hash_auth_tokens(data.submission_deliveries)
    replay = StreamReplay(
        repartition_for_parallelism(deliveries),
        col("batch_no"),
        data.scratch.path("submissions"),
    )
    replay.run_with_restart(
        partial(intake.start_ingest, fixed_traces=True), job, checkpoint
    )
    responses = job.outcome_table.read().join(
        deliveries.select("submission_id", "batch_no"), "submission_id"
    )
    timing_columns = "batch_no", "judged_at", "judged_at > received_at AS is_late"
    return responses.selectExpr(
        RESPONSE_COLUMNS[0], *timing_columns, *RESPONSE_COLUMNS[1:], "ingested_at"
    )


def ingest_and_link_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and linker streams concurrently on one feedback table while requests and traces arrive.

    Which stream creates a link depends on timing. A final sweep links rows stored after the linker's last
    batch, so every row with a match in the index ends up linked.
    """
    data = Dataset(spark, data_dir)
    traces = _build_trace_replay(data)
    linker = _build_linker(data)
    requests = StreamReplay.in_arrival_order(
        hash_auth_tokens(data.raw_requests), NUM_BATCHES, data.scratch.path("requests")
    )
    job = build_ingest_job(data, traces=traces.inbox if traces.deliver_next() else None)
    with (
        running(linker.start(traces.stream(), trigger_seconds=0)) as link_query,
        running(
            intake.start_ingest(requests.stream(), job, data.scratch.path("ingest"), 0)
        ) as ingest_query,
    ):
        has_new_data = True
        while has_new_data:
            has_new_data = requests.deliver_next()
            link_query.processAllAvailable()
            ingest_query.processAllAvailable()
            has_new_data |= traces.deliver_next()
    sweep(spark, linker.feedback, linker.index, NO_BACKLOG_LIMITS)
    return _final_links(data)


def feedback_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, linking, sweep and retention purge on the same tables and return the remaining rows' links."""
    data = Dataset(spark, data_dir)
    feedback = data.feedback_copy.location
    index = data.index_copy.location
    create_tables(spark, feedback, index)
    build_ingest_job(data).run(data.submissions)
    _build_trace_replay(data).run(_build_linker(data).start)
    sweep(spark, feedback, index, now=data.as_of)
    purge(spark, feedback, RETENTION_RULE, now=data.as_of)
    return _final_links(data)


def quota_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the per-user rate limit to the submission stream and return the decisions."""
    data = Dataset(spark, data_dir)
    rate_limits = RateLimits()
    decisions = Table(
        spark,
        data.scratch.path("decisions"),
        intake.QUOTA_DECISIONS_SCHEMA,
        dated_by="judged_at",
    )
    requests = data.submissions.select(*schemas.ARRIVAL_ORDER, "user_id")
    replay = StreamReplay.in_arrival_order(
        requests, NUM_BATCHES, data.scratch.path("submissions")
    )
    rate_limit_args = (
        null_if_empty("user_id"),
        rate_limits.per_user,
        rate_limits.window_seconds,
    )
    replay.run_with_restart(
        intake.start_rate_limit,
        *rate_limit_args,
        decisions,
        data.scratch.path("checkpoint"),
    )
    return decisions.read().selectExpr(
        "submission_id", "quota_key AS user_id", "admitted", "retry_after"
    )


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an out-of-order submission stream to one record per valid payload."""
    data = Dataset(spark, data_dir)
    payloads = UpsertTable(
        spark,
        data.scratch.path("payloads"),
        intake.SEEN_PAYLOADS_SCHEMA,
        ["payload_hash"],
    )
    submissions = data.submissions.drop("auth_header")
    replay = StreamReplay.out_of_order(
        submissions, "submission_id", NUM_BATCHES, data.scratch.path("submissions")
    )
    replay.run_with_restart(
        intake.start_deduplication, payloads, data.scratch.path("checkpoint")
    )
    return payloads.read()


def request_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparsable, invalid and valid requests per hour from an out-of-order stream of raw requests."""
    data = Dataset(spark, data_dir)
    counters = UpsertTable(
        spark,
        data.scratch.path("counters"),
        intake.HOURLY_COUNTS_SCHEMA,
        ["hour_start", "outcome"],
    )
    requests = data.raw_requests.drop("auth_header")
    replay = StreamReplay.out_of_order(
        requests, "submission_id", NUM_BATCHES, data.scratch.path("requests")
    )
    replay.run_with_restart(
        intake.start_request_counters, counters, data.scratch.path("checkpoint")
    )
    return counters.read()


def tracking_candidates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's trace count and latest trace from an out-of-order trace stream."""
    data = Dataset(spark, data_dir)
    candidates = TraceCandidatesView(spark, data.scratch.path("candidates"))
    traces = data.traces.drop(*_CALL_DETAIL_COLUMNS)
    replay = StreamReplay.out_of_order(
        traces, "logged_at", NUM_BATCHES, data.scratch.path("traces")
    )
    replay.run_with_restart(candidates.start)
    return candidates.read()


def claimed_trace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join out-of-order submission and trace streams and return each confirmed trace claim with its wait time."""
    data = Dataset(spark, data_dir)
    confirmed = ConfirmedClaimsView(spark, data.scratch.path("claims"))
    claims = data.submissions.select(*schemas.ARRIVAL_ORDER, "trace_id")
    submissions = StreamReplay.out_of_order(
        claims, "submission_id", NUM_BATCHES, data.scratch.path("submissions")
    )
    trace_log = data.traces.select("trace_id", "logged_at")
    traces = StreamReplay.out_of_order(
        trace_log, "logged_at", NUM_BATCHES, data.scratch.path("traces")
    )
    while submissions.deliver_next() | traces.deliver_next():
        confirmed.start(submissions.stream(), traces.stream()).awaitTermination()
    return confirmed.read()


def _build_linker(data: Dataset) -> StreamingLinker:
    tables = data.feedback_copy.location, data.index_copy.location
    checkpoint = data.scratch.path("linker")
    journal = data.scratch.path("journal")
    return StreamingLinker(
        data.spark, *tables, checkpoint, journal=journal, now=data.as_of
    )


def _build_trace_replay(data: Dataset) -> StreamReplay:
    traces = repartition_for_parallelism(
        data.traces.drop(*_CALL_DETAIL_COLUMNS, "logged_at")
    )
    return StreamReplay(traces, col("batch_no"), data.scratch.path("traces"))


def _successful_batches(linker: StreamingLinker) -> DataFrame:
    return linker.records().filter("event = 'microbatch_success'")


def _final_links(data: Dataset) -> DataFrame:
    existing_keys = data.feedback.select(
        *schemas.FEEDBACK_KEY_COLUMNS, lit(False).alias("is_new")
    )
    feedback = (
        data.feedback_copy.read()
        .join(existing_keys, list(schemas.FEEDBACK_KEY_COLUMNS), "left")
        .fillna({"is_new": True})
    )
    return feedback.select(
        "payload_hash", "feedback_id", "ingested_at", *LINK_FIELDS, "is_new"
    )
