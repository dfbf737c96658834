"""As-of lookups of the traces that precede feedback in the same conversation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number

from thumbtrace.functions.times import SECOND
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.timeline import with_running_aggregates
from thumbtrace.sources.scratch import Scratch


def with_preceding_trace(df: DataFrame, index: DataFrame) -> DataFrame:
    """Look up the index rows for each row's `tracking_id` as of its timestamp `at`, inclusive.

    Adds `traces_so_far`, their count, and `preceding`, their maximum `(request_time, trace_id)` or null.
    """
    traces = index.filter(
        "tracking_id IS NOT NULL AND request_time IS NOT NULL"
    ).selectExpr(
        "tracking_id",
        "unix_micros(request_time) AS at",
        "1L AS traces_so_far",
        "struct(request_time, trace_id) AS preceding",
        "true AS _is_trace",
    )
    events = df.withColumn("traces_so_far", lit(0)).unionByName(
        traces, allowMissingColumns=True
    )
    timeline = with_running_aggregates(
        events, ["tracking_id"], traces_so_far=F.sum, preceding=F.max
    )
    return timeline.filter("_is_trace IS NULL").drop("_is_trace")


def get_recent_traces(
    feedback: DataFrame,
    index: DataFrame,
    window_seconds: int,
    max_candidates: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the latest distinct index rows of each feedback row's conversation in the window ending at `ingested_at`.

    Traces are numbered in time order per conversation, and each feedback row gets the running trace count at its
    timestamp. Its candidates are the last `max_candidates` numbers up to that count, so an equi-join can fetch them
    and no range join is needed.
    """
    tiebreak_window = Window.partitionBy("tracking_id", "request_time").orderBy(
        desc("trace_id")
    )
    traces = (
        index.filter("tracking_id IS NOT NULL AND request_time IS NOT NULL")
        .distinct()
        .withColumn("tie_no", row_number().over(tiebreak_window))
        .filter(f"tie_no <= {max_candidates}")
        .selectExpr("*", "unix_micros(request_time) AS at", "1 AS so_far")
    )
    feedback_events = feedback.selectExpr(
        "feedback_id", "tracking_id", "unix_micros(ingested_at) AS at", "0 AS so_far"
    )
    events = scratch.keep(traces).unionByName(feedback_events, allowMissingColumns=True)
    timeline = scratch.keep(
        with_running_aggregates(events, ["tracking_id"], so_far=F.sum)
    )

    numbered_traces = timeline.filter("tie_no IS NOT NULL").selectExpr(
        "tracking_id", "so_far - tie_no + 1 AS trace_no", "trace_id", "request_time"
    )
    candidate_keys = (
        timeline.filter("tie_no IS NULL AND so_far > 0")
        .withColumn(
            "candidate_no",
            expr(f"explode(sequence(1, int(least(so_far, {max_candidates}))))"),
        )
        .selectExpr(
            "feedback_id",
            "tracking_id",
            "at",
            "candidate_no",
            "so_far - candidate_no + 1 AS trace_no",
        )
    )
    return (
        skew_safe_join(
            candidate_keys, numbered_traces, "tracking_id", "trace_no", how="inner"
        )
        .filter(f"unix_micros(request_time) >= at - {window_seconds * SECOND}")
        .select("feedback_id", "candidate_no", "trace_id", "request_time")
    )
