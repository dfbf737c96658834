"""Data integrity checks for the stored tables, which do not enforce constraints."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from thumbtrace.functions.identity import feedback_id, payload_hash
from thumbtrace.functions.text import first_matching_label, matching_labels
from thumbtrace.functions.times import SECOND, period_start
from thumbtrace.operators.deduplication import with_canonical_payload
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.linking import with_trace_known
from thumbtrace.operators.ranking import with_row_number
from thumbtrace.operators.traces import merge_trace_batches
from thumbtrace.operators.validation import score_in_range
from thumbtrace.schemas import (
    EXACT_MATCH,
    FEEDBACK_KEY_COLUMNS,
    NO_MATCH,
    PAYLOAD_FIELDS,
    RECENT_MATCH,
    SCORE_FIELDS,
    TRACE_ID_MATCH,
)
from thumbtrace.sources.inputs import repartition_for_parallelism
from thumbtrace.sources.scratch import Scratch


def audit_feedback(feedback: DataFrame, trace_tables: Sequence[DataFrame]) -> DataFrame:
    """Find modified payloads and inconsistent or dangling links, returning one row per feedback row and `finding`."""
    mode = col("link_mode")
    count = col("link_match_count")
    target = col("link_target_trace_id")
    first_score_ok, second_score_ok = (
        coalesce(score_in_range(name), lit(True)) for name in SCORE_FIELDS
    )
    scores_ok = first_score_ok & second_score_ok
    count_ok = (
        when(mode == NO_MATCH, count == 0)
        .when(mode.isin(TRACE_ID_MATCH, EXACT_MATCH), count == 1)
        .when(mode == RECENT_MATCH, count > 1)
    )
    trace_id_mismatch = (mode == TRACE_ID_MATCH) & ~target.eqNullSafe(col("trace_id"))
    findings = matching_labels(
        {
            "score_out_of_range": ~scores_ok,
            "hash_mismatch": scores_ok
            & (col("payload_hash") != payload_hash("canonical_payload")),
            "id_mismatch": col("feedback_id") != feedback_id("payload_hash"),
            "unknown_mode": ~mode.isin(
                NO_MATCH, TRACE_ID_MATCH, EXACT_MATCH, RECENT_MATCH
            ),
            "wrong_count": ~count_ok,
            "missing_target": (mode != NO_MATCH) & isnull(target),
            "wrong_target": isnotnull(target)
            & ((mode == NO_MATCH) | trace_id_mismatch),
        }
    )
    # Only the dangling target check needs a shuffle, and it shuffles just two columns.
    trace_ids = reduce(
        DataFrame.union, (table.select("trace_id") for table in trace_tables)
    )
    targets = feedback.filter(isnotnull(target)).select(
        "feedback_id", target.alias("trace_id")
    )
    dangling_links = with_trace_known(targets, trace_ids).filter("NOT trace_known")
    canonicalized = with_canonical_payload(repartition_for_parallelism(feedback))
    row_findings = canonicalized.select(
        "feedback_id", explode(findings).alias("finding")
    )
    return row_findings.union(
        dangling_links.select("feedback_id", lit("dangling_target"))
    )


def find_index_drift(index: DataFrame, traces: DataFrame) -> DataFrame:
    """Return traces that differ between the index and their last delivered log row, with the first `finding`."""
    values_expr = "struct(tracking_id, request_time)"
    logged = merge_trace_batches(None, traces).selectExpr(
        "trace_id", f"{values_expr} AS logged"
    )
    indexed = index.groupBy("trace_id").agg(
        expr("count(*) AS index_rows"), expr(f"max({values_expr}) AS indexed")
    )
    finding = first_matching_label(
        {
            "not_indexed": isnull("index_rows"),
            "repeated_in_index": expr("index_rows > 1"),
            "not_in_traces": isnull("logged"),
            "tracking_id_differs": expr(
                "logged.tracking_id IS DISTINCT FROM indexed.tracking_id"
            ),
            "request_time_differs": expr(
                "logged.request_time IS DISTINCT FROM indexed.request_time"
            ),
        }
    )
    return (
        logged.join(indexed, "trace_id", "full")
        .select(
            "trace_id",
            finding.alias("finding"),
            expr("coalesce(index_rows, 0) AS index_rows"),
        )
        .filter("finding IS NOT NULL")
    )


def find_undetected_retries(
    feedback: DataFrame, max_gap_seconds: int, scratch: Scratch
) -> DataFrame:
    """Find rows that duplicate an earlier payload within `max_gap_seconds`, ignoring `request_id` and `timestamp`.

    Duplicates in the same time bucket of `max_gap_seconds` always belong to the same session, so sessionization
    runs on buckets. Only rows in sessions with more than one row are then sorted.
    """
    gap_micros = max_gap_seconds * SECOND
    # Adding zero normalizes -0.0 to 0.0, so equal scores produce the same hash.
    fields = [
        f"{name} + 0 AS {name}" if name in SCORE_FIELDS else name
        for name in PAYLOAD_FIELDS
    ]
    content_fields = ", ".join(
        field for field in fields if field not in ("request_id", "timestamp")
    )
    hashed = feedback.selectExpr(
        "feedback_id",
        "unix_micros(ingested_at) AS at",
        f"unhex(sha2(to_json(struct({content_fields})), 256)) AS content",
    )
    hashed = scratch.keep(
        hashed.withColumn("slice", period_start(col("at"), gap_micros))
    )

    bucket_window = Window.partitionBy("content").orderBy("slice")
    continues_session = (
        col("earliest.at") - lag("last_at").over(bucket_window) <= gap_micros
    )
    session_buckets = (
        hashed.groupBy("content", "slice")
        .agg(
            F.min(struct("at", "feedback_id")).alias("earliest"),
            F.max("at").alias("last_at"),
            F.count("*").alias("size"),
        )
        .withColumn("opens", when(continues_session, None).otherwise(col("earliest")))
        .withColumn("original", F.max("opens").over(bucket_window))
        .withColumn(
            "run_size", F.sum("size").over(Window.partitionBy("content", "original"))
        )
        .filter("run_size > 1")
        .selectExpr(
            "content",
            "slice",
            "original.feedback_id AS original_feedback_id",
            "original.at AS original_at",
        )
    )
    session_rows = skew_safe_join(
        hashed, session_buckets, "content", "slice", how="inner"
    ).drop("content", "slice")
    return (
        with_row_number(
            session_rows, ["original_feedback_id"], ["at", "feedback_id"], scratch
        )
        .filter("place > 1")
        .selectExpr(
            "feedback_id",
            "original_feedback_id",
            "int(place - 1) AS retry_no",
            f"(at - original_at) / {SECOND} AS delay_seconds",
        )
    )


def find_orphaned_index_rows(
    feedback: DataFrame, deleted: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the indexed traces of conversations that would have no feedback left after the given deletions."""
    orphaned_conversations = (
        feedback.join(
            deleted.select(*FEEDBACK_KEY_COLUMNS, lit(True).alias("deleted")),
            list(FEEDBACK_KEY_COLUMNS),
            "left",
        )
        .groupBy("tracking_id")
        .agg(
            expr("count(deleted) AS deleted_feedback"), expr("count(*) AS all_feedback")
        )
        .filter("deleted_feedback = all_feedback")
    )
    index_counts = index.groupBy("tracking_id", "trace_id").agg(
        expr("count(*) AS index_rows")
    )
    return skew_safe_join(
        index_counts, orphaned_conversations, "tracking_id", how="inner"
    ).drop("all_feedback")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its position, name, data type, table row count and null count."""
    stack_args = ", ".join(
        f"{position}, '{field.name}', '{field.dataType.simpleString()}', row_count, row_count - `{field.name}`"
        for position, field in enumerate(df.schema, start=1)
    )
    counts = df.selectExpr(
        "count(*) AS row_count",
        *(f"count(`{name}`) AS `{name}`" for name in df.columns),
    )
    return counts.select(
        lit(table_name).alias("table_name"),
        expr(
            f"stack({len(df.columns)}, {stack_args}) AS (column_no, column_name, data_type, row_count, null_count)"
        ),
    )
