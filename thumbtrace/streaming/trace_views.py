"""Materialized views over the trace stream that stay correct with late, duplicate and updated traces.

A later row can retract an earlier row's contribution, and lateness is unbounded. Streaming aggregations and
stream-stream joins support neither, so state is stored in tables and each micro-batch recomputes only the
affected keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from thumbtrace.functions.times import seconds_between
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.traces import (
    normalize,
    one_row_per_trace,
    tracking_candidates,
)
from thumbtrace.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema
from thumbtrace.sources.tables import UpsertTable, Table
from thumbtrace.streaming.micro_batches import MicroBatch, start_micro_batch_query

_CURRENT_TRACES_SCHEMA = schema(
    trace_id=STRING,
    tracking_id=STRING,
    request_time=TIMESTAMP,
    batch_no=INT,
    former_tracking_id=STRING,
)
_CANDIDATES_SCHEMA = schema(
    tracking_id=STRING,
    match_count=BIGINT,
    latest_trace_id=STRING,
    latest_request_time=TIMESTAMP,
)

_CLAIMS_SCHEMA = schema(submission_id=BIGINT, trace_id=STRING, received_at=TIMESTAMP)
_FIRST_SEEN_SCHEMA = schema(trace_id=STRING, trace_logged_at=TIMESTAMP)
_CONFIRMED_CLAIMS_SCHEMA = schema(
    submission_id=BIGINT,
    trace_id=STRING,
    trace_logged_at=TIMESTAMP,
    wait_seconds=DOUBLE,
)


class TraceCandidatesView:
    """Trace count and latest trace per conversation. Traces are deduplicated, keeping the highest ``batch_no``."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._traces = UpsertTable(
            spark, f"{base_path}/traces", _CURRENT_TRACES_SCHEMA, ["trace_id"]
        )
        self._candidates = UpsertTable(
            spark, f"{base_path}/candidates", _CANDIDATES_SCHEMA, ["tracking_id"]
        )
        self._checkpoint = f"{base_path}/checkpoint"

    def start(
        self, traces_df: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query or resume it from its checkpoint. Traces may arrive out of order."""
        return start_micro_batch_query(
            normalize(traces_df, "batch_no"),
            self._update,
            self._checkpoint,
            trigger_seconds,
        )

    def read(self) -> DataFrame:
        """Return the conversations that currently have at least one trace."""
        return self._candidates.read().filter("match_count IS NOT NULL")

    def _update(self, batch: MicroBatch) -> None:
        version_expr = "struct(batch_no, request_time, tracking_id)"
        incoming_df = one_row_per_trace(batch.rows, ["batch_no"])
        existing_df = self._traces.matching(incoming_df, "trace_id").selectExpr(
            "trace_id", f"{version_expr} AS held"
        )
        updates_df = incoming_df.join(existing_df, "trace_id", "left").filter(
            f"held IS NULL OR {version_expr} > held"
        )
        upserted_df = self._traces.upsert(
            updates_df.withColumn("former_tracking_id", col("held.tracking_id")),
            batch.label,
        )

        affected_keys_df = (
            upserted_df.selectExpr(
                "stack(2, tracking_id, former_tracking_id) AS tracking_id"
            )
            .dropna()
            .distinct()
        )
        recomputed_df = tracking_candidates(
            self._traces.matching(affected_keys_df, "tracking_id")
        )
        self._candidates.upsert(
            affected_keys_df.join(recomputed_df, "tracking_id", "left"), batch.label
        )


class ConfirmedClaimsView:
    """Submissions whose claimed trace has been logged, with the wait time from submission to trace logging."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._claims = Table(
            spark, f"{base_path}/claims", _CLAIMS_SCHEMA, dated_by="received_at"
        )
        self._first_seen = UpsertTable(
            spark, f"{base_path}/first_seen", _FIRST_SEEN_SCHEMA, ["trace_id"]
        )
        self._confirmed = UpsertTable(
            spark, f"{base_path}/confirmed", _CONFIRMED_CLAIMS_SCHEMA, ["submission_id"]
        )
        self._checkpoint = f"{base_path}/checkpoint"

    def start(
        self,
        submissions_df: DataFrame,
        traces_df: DataFrame,
        trigger_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query over both streams. A submission may arrive before or after its trace."""
        combined_df = submissions_df.select(_CLAIMS_SCHEMA.names).unionByName(
            traces_df.select("trace_id", "logged_at"), allowMissingColumns=True
        )
        return start_micro_batch_query(
            combined_df.filter("trace_id != ''"),
            self._update,
            self._checkpoint,
            trigger_seconds,
        )

    def read(self) -> DataFrame:
        """Return the claims confirmed so far, each with the earliest time at which its trace was logged."""
        return self._confirmed.read()

    def _update(self, batch: MicroBatch) -> None:
        new_claims_df = self._claims.append(
            batch.rows.filter("submission_id IS NOT NULL"), batch.label
        )

        traces_df = batch.rows.filter("submission_id IS NULL")
        incoming_df = traces_df.groupBy("trace_id").agg(
            F.min("logged_at").alias("trace_logged_at")
        )
        existing_df = self._first_seen.matching(
            traces_df, "trace_id"
        ).withColumnRenamed("trace_logged_at", "held")
        updates_df = incoming_df.join(existing_df, "trace_id", "left").filter(
            "held IS NULL OR trace_logged_at < held"
        )
        upserted_first_seen_df = self._first_seen.upsert(updates_df, batch.label)

        unchanged_first_seen_df = self._first_seen.matching(
            new_claims_df, "trace_id"
        ).join(upserted_first_seen_df, "trace_id", "left_anti")
        confirmed_df = skew_safe_join(
            self._claims.read(), upserted_first_seen_df, "trace_id", how="inner"
        ).unionByName(
            skew_safe_join(
                new_claims_df, unchanged_first_seen_df, "trace_id", how="inner"
            )
        )
        wait_seconds = greatest(
            seconds_between("received_at", "trace_logged_at"), lit(0.0)
        )
        self._confirmed.upsert(
            confirmed_df.withColumn("wait_seconds", wait_seconds), batch.label
        )
