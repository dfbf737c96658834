"""Streaming jobs for incoming requests: full ingestion, plus standalone rate limiting, deduplication and counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from thumbtrace.functions.identity import feedback_id
from thumbtrace.functions.times import utc_hour
from thumbtrace.operators.deduplication import count_payload_copies, with_feedback_ids
from thumbtrace.operators.parsing import parse_bodies
from thumbtrace.operators.quotas import rate_limit
from thumbtrace.operators.traces import TraceLookups
from thumbtrace.operators.validation import validation_errors
from thumbtrace.plans.ingest import IngestJob
from thumbtrace.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    QUOTA_USAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from thumbtrace.sources.ledger import QuotaStateStore
from thumbtrace.sources.scratch import Scratch
from thumbtrace.sources.tables import UpsertTable, Table
from thumbtrace.streaming.micro_batches import MicroBatch, start_micro_batch_query

QUOTA_DECISIONS_SCHEMA = schema(
    submission_id=BIGINT,
    judged_at=TIMESTAMP,
    quota_key=STRING,
    admitted=BOOLEAN,
    retry_after=INT,
)
SEEN_PAYLOADS_SCHEMA = schema(
    payload_hash=STRING,
    feedback_id=STRING,
    first_submission_id=BIGINT,
    first_received_at=TIMESTAMP,
    last_received_at=TIMESTAMP,
    deliveries=BIGINT,
)
HOURLY_COUNTS_SCHEMA = schema(hour_start=TIMESTAMP, outcome=STRING, requests=BIGINT)


def start_ingest(
    requests: DataFrame,
    ingest: IngestJob,
    checkpoint: str,
    trigger_seconds: int | None = None,
    fixed_traces: bool = False,
) -> StreamingQuery:
    """Run the ingest job on every micro-batch. If requests arrive in order, the results match a single batch run.

    A late request is checked against the quotas at the latest timestamp seen. A replayed batch has already been
    processed, so it adds no rows. With `fixed_traces`, the trace log is snapshotted once into two narrow lookup tables
    in the checkpoint directory and never read again. Otherwise each batch scans the current trace log.
    """
    traces = (
        _snapshot_trace_facts(ingest, f"{checkpoint}/traces")
        if fixed_traces and ingest.traces
        else None
    )
    return start_micro_batch_query(
        requests,
        lambda batch: ingest.run(batch.rows, traces),
        checkpoint,
        trigger_seconds,
    )


def _snapshot_trace_facts(ingest: IngestJob, location: str) -> TraceLookups:
    lookups = ingest.trace_facts()._asdict()
    tables = {
        name: Table(ingest.spark, f"{location}/{name}", df.schema.toNullable())
        for name, df in lookups.items()
    }
    return TraceLookups(
        **{
            name: table.append(lookups[name], label="snapshot")
            for name, table in tables.items()
        }
    )


def start_rate_limit(
    requests: DataFrame,
    key: Column,
    limit: int,
    window_seconds: int,
    decisions: Table,
    checkpoint: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Append a `QUOTA_DECISIONS_SCHEMA` row per request with a key. Late requests use the latest timestamp seen."""
    state_store = QuotaStateStore(decisions.spark, decisions.location)
    tier = "key"

    def process_batch(batch: MicroBatch) -> None:
        written_df = decisions.written(batch.label)
        if written_df is None:
            with Scratch(decisions.spark) as scratch:
                keys = {tier: col("quota_key")}
                limits = {tier: limit}
                state = state_store.after(decisions.appends())
                evaluated_df = rate_limit(
                    batch.rows,
                    keys,
                    limits,
                    window_seconds,
                    scratch,
                    state.spent,
                    state.clock,
                )
                written_df = decisions.append(
                    evaluated_df.withColumn("admitted", isnull("refused_by")),
                    batch.label,
                )
        if not state_store.is_done(run_number := decisions.appends()):
            clock = coalesce(
                F.max(unix_micros("judged_at")),
                lit(state_store.after(run_number - 1).clock),
            )
            admissions = (
                written_df.filter("admitted")
                .withColumn("tier", lit(tier))
                .select(QUOTA_USAGE_SCHEMA.names)
            )
            state_store.close(
                run_number,
                admissions,
                written_df.select(clock).first()[0],
                window_seconds,
            )

    keyed_df = requests.select(
        "submission_id", "received_at", key.alias("quota_key")
    ).filter("quota_key IS NOT NULL")
    return start_micro_batch_query(keyed_df, process_batch, checkpoint, trigger_seconds)


def start_deduplication(
    submissions: DataFrame,
    payloads: UpsertTable,
    checkpoint: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain one `SEEN_PAYLOADS_SCHEMA` row per valid payload, even if duplicates arrive late or out of order.

    There is no watermark, because hashes must never be evicted from state. The recommended settings use RocksDB for it.
    """
    counts_df = count_payload_copies(with_feedback_ids(submissions)).withColumn(
        "feedback_id", feedback_id("payload_hash")
    )
    return _start_upsert_stream(counts_df, payloads, checkpoint, trigger_seconds)


def start_request_counters(
    requests: DataFrame,
    counters: UpsertTable,
    checkpoint: str,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain hourly counts (`HOURLY_COUNTS_SCHEMA`) of unparsable, invalid and valid raw requests.

    A late request is counted in the hour of its `received_at`.
    """
    outcome = (
        when(isnotnull("parse_error"), "parse_failed")
        .when(size(validation_errors()) > 0, "validation_failed")
        .otherwise("valid")
    )
    outcomes_df = parse_bodies(requests).select(
        utc_hour("received_at").alias("hour_start"), outcome.alias("outcome")
    )
    counts_df = outcomes_df.groupBy("hour_start", "outcome").agg(
        count("*").alias("requests")
    )
    return _start_upsert_stream(counts_df, counters, checkpoint, trigger_seconds)


def _start_upsert_stream(
    agg_df: DataFrame, table: UpsertTable, checkpoint: str, trigger_seconds: int | None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch.

    The write has no label, because a replayed batch must be recomputed to update the state store. Upserting the same
    totals again is idempotent.
    """
    return start_micro_batch_query(
        agg_df,
        lambda batch: table.upsert(batch.rows),
        checkpoint,
        trigger_seconds,
        "update",
    )
