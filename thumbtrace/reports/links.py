"""Reports on link coverage, link accuracy and the causes of unmatched feedback."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    trim,
    unix_date,
    when,
)

from thumbtrace.functions.text import ascii_lower, first_matching_label
from thumbtrace.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    time_before,
    utc_date,
)
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.linking import unmatched, with_trace_known
from thumbtrace.operators.preceding import with_preceding_trace
from thumbtrace.operators.traces import normalize, tagged_id, tracking_candidates
from thumbtrace.schemas import (
    EXACT_MATCH,
    NO_MATCH,
    RECENT_MATCH,
    RECONCILED_SUFFIX,
    TRACE_ID_MATCH,
)

_LINKED_COUNTS = {
    "by_trace_id": TRACE_ID_MATCH,
    "by_tracking_exact": EXACT_MATCH,
    "by_tracking_recent": RECENT_MATCH,
}
_IN_INDEX, _IN_TRACES, _IN_ARCHIVE = 1, 2, 3


def daily_coverage(feedback: DataFrame) -> DataFrame:
    """Return counts by link mode and the daily and rolling 7-day link rates per ingest date and system."""
    mode = col("link_mode")
    is_linked = mode.isin(*_LINKED_COUNTS.values())
    daily_counts = feedback.groupBy(
        utc_date("ingested_at").alias("ingest_date"), "pims"
    ).agg(
        count("*").alias("feedback_rows"),
        *(
            count_if(mode == value).alias(name)
            for name, value in {**_LINKED_COUNTS, "unmatched": NO_MATCH}.items()
        ),
        count_if(is_linked & col("link_reason").endswith(RECONCILED_SUFFIX)).alias(
            "reconciled"
        ),
        count_if(is_linked).alias("linked"),
    )
    window_7d = (
        Window.partitionBy("pims").orderBy(unix_date("ingest_date")).rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "link_rate": expr("linked / feedback_rows"),
            "link_rate_7d": F.sum("linked").over(window_7d)
            / F.sum("feedback_rows").over(window_7d),
        }
    ).drop("linked")


def diagnose_unmatched(
    feedback: DataFrame,
    index: DataFrame,
    traces: DataFrame,
    archive: DataFrame,
    lookback_hours: int,
    now: datetime,
) -> DataFrame:
    """Classify each unmatched row by `cause`, which indicates the job that would repair it."""
    known_traces = (
        index.selectExpr("trace_id", "tracking_id", f"{_IN_INDEX} AS source")
        .union(normalize(traces).selectExpr("trace_id", "tracking_id", f"{_IN_TRACES}"))
        .union(
            normalize(archive).selectExpr("trace_id", "tracking_id", f"{_IN_ARCHIVE}")
        )
    )

    def explode_join_keys(df: DataFrame) -> DataFrame:
        join_keys = array(*map(tagged_id, ("trace_id", "tracking_id", "spelling")))
        return df.withColumn("spelling", ascii_lower(trim("tracking_id"))).withColumn(
            "id", explode(join_keys)
        )

    source_by_key = (
        explode_join_keys(known_traces)
        .groupBy("id")
        .agg(F.min("source").alias("source"))
    )
    is_exact = ~col("id").startswith("spelling")
    source = col("source")
    feedback_sources = (
        skew_safe_join(explode_join_keys(unmatched(feedback)), source_by_key, "id")
        .groupBy("feedback_id", "ingested_at")
        .agg(
            F.min(when(is_exact, source)).alias("source"),
            F.min(source).alias("by_spelling"),
        )
    )
    cause = first_matching_label(
        {
            "awaiting_sweep": (source == _IN_INDEX)
            & (col("ingested_at") >= time_before(now, lookback_hours * HOUR)),
            "outside_lookback": source == _IN_INDEX,
            "awaiting_stream": source == _IN_TRACES,
            "only_in_archive": source == _IN_ARCHIVE,
            "tracking_id_spelling": isnotnull("by_spelling"),
            "no_trace": lit(True),
        }
    )
    return feedback_sources.select("feedback_id", cause.alias("cause"))


def find_stale_links(feedback: DataFrame, index: DataFrame) -> DataFrame:
    """Find tracking ID links that would resolve differently against `index`. Links are final and are not updated."""
    tracking_links = feedback.filter(col("link_mode").isin(EXACT_MATCH, RECENT_MATCH))
    joined = skew_safe_join(
        with_trace_known(tracking_links, index.filter("trace_id != ''")),
        tracking_candidates(index),
        "tracking_id",
    )
    finding = first_matching_label(
        {
            "claimed_trace_known": col("trace_known"),
            "no_candidates": isnull("match_count"),
            "other_target": expr(
                "link_target_trace_id IS DISTINCT FROM latest_trace_id"
            ),
            "other_count": expr("link_match_count != match_count"),
        }
    )
    return joined.select(
        "feedback_id",
        finding.alias("finding"),
        expr("if(trace_known, trace_id, latest_trace_id) AS current_target"),
        expr("if(trace_known, 1, coalesce(match_count, 0)) AS current_count"),
    ).filter("finding IS NOT NULL")


def fallback_accuracy(feedback: DataFrame, index: DataFrame) -> DataFrame:
    """Count how often the latest trace and the latest preceding trace match the claimed one, by conversation size."""
    deduplicated_index = index.groupBy("tracking_id", "trace_id").agg(
        F.max("request_time").alias("request_time")
    )
    claims = feedback.selectExpr(
        "tracking_id", "trace_id", "unix_micros(ingested_at) AS at"
    ).dropna()
    cases = skew_safe_join(
        with_preceding_trace(claims, index),
        deduplicated_index,
        "tracking_id",
        "trace_id",
        how="left_semi",
    )
    size = col("match_count")
    size_band = first_matching_label(
        {"1": size == 1, "2-5": size <= 5, "6-20": size <= 20, "21+": size > 20}
    )
    return (
        skew_safe_join(
            cases, tracking_candidates(deduplicated_index), "tracking_id", how="inner"
        )
        .groupBy(size_band.alias("size_band"))
        .agg(
            expr("count(*) AS cases"),
            expr("count_if(latest_trace_id = trace_id) AS latest_hits"),
            expr("count_if(preceding.trace_id = trace_id) AS preceding_hits"),
        )
    )


def feedback_delay(feedback: DataFrame, index: DataFrame) -> DataFrame:
    """Return approximate percentiles of call-to-feedback delay per link mode, to help tune the maximum trace age."""
    linked = feedback.filter(col("link_mode") != NO_MATCH).withColumn(
        "trace_id", col("link_target_trace_id")
    )
    call_times = (
        index.filter("request_time IS NOT NULL")
        .groupBy("trace_id")
        .agg(F.max("request_time").alias("called_at"))
    )
    linked = skew_safe_join(linked, call_times, "trace_id", how="inner")
    percentiles = (50, 90, 99)
    delays = percentile_approx(
        micros_between("called_at", "ingested_at"), [p / 100 for p in percentiles]
    )
    return linked.groupBy("link_mode").agg(
        count("*").alias("linked_rows"),
        *(
            (delays[i] / SECOND).alias(f"p{p}_seconds")
            for i, p in enumerate(percentiles)
        ),
    )
