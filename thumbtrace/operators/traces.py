"""Normalize any supported trace log schema into the index and lookups used for linking."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit
from pyspark.sql.types import TimestampType

from thumbtrace.functions.times import parse_iso_time
from thumbtrace.operators.joins import bloom_prefilter
from thumbtrace.operators.reduction import max_per_key
from thumbtrace.schemas import TRACE_INDEX_SCHEMA

# Source columns for a trace's tracking id, in order of precedence: a dedicated column, then two map columns.
TRACKING_ID_SOURCES = ("tracking_id", "tags", "trace_metadata")


def extract_tracking_id(traces: DataFrame, source_col: str) -> Column:
    """Return the tracking id from `source_col`, or null if the table has no such column."""
    if source_col not in traces.columns:
        return lit(None).cast("string")
    return (
        col(source_col)
        if source_col == "tracking_id"
        else col(source_col)["tracking_id"]
    )


def resolved_tracking_id(traces: DataFrame) -> Column:
    """Return the first non-null tracking id. The empty string counts as an id."""
    return coalesce(
        *(extract_tracking_id(traces, source_col) for source_col in TRACKING_ID_SOURCES)
    )


def request_time(traces: DataFrame) -> Column:
    """Return the call's start time as a timestamp. Values without a time zone are UTC; unparseable ones become null."""
    raw_time = col("request_time")
    if isinstance(traces.schema["request_time"].dataType, TimestampType):
        return raw_time
    return parse_iso_time(raw_time.cast("string"))


def tagged_id(kind: str) -> Column:
    """Prefix an id with its column name, so that a single join can match several id types."""
    return concat(lit(f"{kind}:"), kind)


def normalize(traces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the three index columns and `extra_cols` from rows with a non-null trace id. Does not deduplicate."""
    return select_index_columns(traces.filter("trace_id IS NOT NULL"), *extra_cols)


def select_index_columns(traces: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the three index columns and `extra_cols` from every row."""
    return traces.select(
        "trace_id",
        resolved_tracking_id(traces).alias("tracking_id"),
        request_time(traces).alias("request_time"),
        *extra_cols,
    )


def one_row_per_trace(
    traces: DataFrame, precedence: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Deduplicate normalized traces by id, keeping the maximum by `precedence`, then request time, then tracking id."""
    latest = max_per_key(
        traces, ["trace_id"], [*precedence, "request_time", "tracking_id"], **totals
    )
    return latest.select(*TRACE_INDEX_SCHEMA.names, *precedence, *totals)


def merge_trace_batches(existing: DataFrame | None, traces: DataFrame) -> DataFrame:
    """Upsert a trace log into the existing normalized rows in `batch_no` order and return the resulting index.

    A later batch overwrites a trace even with an earlier time or no tracking id, so one pass computes the final state.
    A log without a `batch_no` column is treated as a single batch.
    """
    batched = (
        traces
        if "batch_no" in traces.columns
        else traces.withColumn("batch_no", lit(1))
    )
    versions = normalize(batched, "batch_no")
    if existing is not None:
        versions = versions.unionByName(existing, allowMissingColumns=True)
    return one_row_per_trace(versions, ["batch_no"]).drop("batch_no")


def tracking_candidates(traces: DataFrame) -> DataFrame:
    """Aggregate normalized traces by tracking id into `match_count`, `latest_trace_id` and `latest_request_time`.

    Feedback is always joined to this aggregate instead of the traces, so a hot tracking id causes no join fan-out.
    """
    tracked = traces.filter("tracking_id IS NOT NULL")
    latest = max_per_key(
        tracked, ["tracking_id"], ["request_time", "trace_id"], match_count=count("*")
    )
    return latest.selectExpr(
        "tracking_id",
        "match_count",
        "trace_id AS latest_trace_id",
        "request_time AS latest_request_time",
    )


class TraceLookups(NamedTuple):
    """Trace log lookup tables used at ingest: the `trace_time` of each `trace_id`, and the tracking candidates."""

    times: DataFrame
    candidates: DataFrame

    @classmethod
    def of(cls, traces: DataFrame) -> Self:
        """Build the lookups from a trace log. At ingest, tracking ids come only from `tags`, and every log row counts."""
        normalized = traces.select(
            "trace_id",
            extract_tracking_id(traces, "tags").alias("tracking_id"),
            request_time(traces).alias("request_time"),
        )
        times = (
            normalized.filter("trace_id != ''")
            .groupBy("trace_id")
            .agg(F.max("request_time").alias("trace_time"))
        )
        return cls(times, tracking_candidates(normalized))

    def asked_by(self, requests: DataFrame) -> Self:
        """Bloom-filter the lookups to the ids in `requests` to avoid shuffling the rest. False positives may remain."""
        times = bloom_prefilter(self.times, requests, "trace_id")
        return TraceLookups(
            times, bloom_prefilter(self.candidates, requests, "tracking_id")
        )


def get_model_calls(traces: DataFrame) -> DataFrame:
    """Return the model call details from the most recently logged row for each trace id."""
    call_cols = [
        "logged_at",
        "request_time",
        "trace_state",
        "execution_duration_ms",
        "model",
        "prompt_version",
    ]
    flattened = traces.withColumns(
        {tag: col("tags")[tag] for tag in ("model", "prompt_version")}
    )
    return max_per_key(
        flattened.filter("trace_id IS NOT NULL"), ["trace_id"], call_cols
    ).drop("logged_at")
