"""Reports that profile the trace log consumed by the linker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
)

from thumbtrace.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    utc_date,
)
from thumbtrace.operators.components import connected_components
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.timeline import running_aggregates_by_timestamp
from thumbtrace.operators.traces import (
    TRACKING_ID_SOURCES,
    resolved_tracking_id,
    extract_tracking_id,
)
from thumbtrace.sources.scratch import Scratch

_LATENESS_THRESHOLDS = {"over_minute": MINUTE, "over_hour": HOUR, "over_week": 7 * DAY}


def tracking_sources(traces: DataFrame) -> DataFrame:
    """Count trace rows by tracking id source, and those where ingest, which reads only tags, sees a different id."""
    column_id, tag_id, metadata_id = ids = [
        extract_tracking_id(traces, source) for source in TRACKING_ID_SOURCES
    ]
    resolved_id = resolved_tracking_id(traces)
    return traces.groupBy(
        isnotnull(column_id).alias("in_column"),
        isnotnull(tag_id).alias("in_tags"),
        isnotnull(metadata_id).alias("in_metadata"),
    ).agg(
        count("*").alias("trace_rows"),
        count_if(least(*ids) != greatest(*ids)).alias("conflicting_rows"),
        count_if(~resolved_id.eqNullSafe(tag_id)).alias("hidden_from_ingest"),
        count_distinct(resolved_id).alias("tracking_ids"),
    )


def arrival_lag(traces: DataFrame, scratch: Scratch) -> DataFrame:
    """Summarize the lag between each trace's request and its first log entry, per date, with exact percentiles.

    A percentile is the smallest lag at which the cumulative count reaches that fraction of the day's traces. The count
    is computed over lag buckets, so a day's traces are never sorted in a single task.
    """
    first_rows = (
        traces.filter("trace_id IS NOT NULL")
        .groupBy("trace_id")
        .agg(
            expr(
                "min(struct(logged_at, request_time IS NULL AS untimed, request_time)) AS earliest"
            )
        )
        .select("earliest.*")
        .filter("NOT untimed")
    )
    lag = micros_between("request_time", "logged_at")
    lag_counts = scratch.keep(
        first_rows.groupBy(
            utc_date("logged_at").alias("logged_date"), lag.alias("at")
        ).count()
    )
    daily_totals = lag_counts.groupBy("logged_date").agg(
        expr("sum(count) AS trace_count"),
        *(
            expr(f"sum(if(at > {threshold}, count, 0)) AS {name}")
            for name, threshold in _LATENESS_THRESHOLDS.items()
        ),
    )
    running_counts = running_aggregates_by_timestamp(
        lag_counts, ["logged_date"], slice_micros=10 * SECOND, count=F.sum
    )
    percentiles = {
        f"p{percentile}_seconds": f"min(if(count * 100 >= trace_count * {percentile}, at, NULL)) / {SECOND}"
        for percentile in (50, 95, 99)
    }
    return (
        skew_safe_join(running_counts, daily_totals, "logged_date", how="inner")
        .groupBy(daily_totals.columns)
        .agg(*(expr(value).alias(name) for name, value in percentiles.items()))
        .select("logged_date", "trace_count", *percentiles, *_LATENESS_THRESHOLDS)
    )


def frequent_tracking_ids(traces: DataFrame, min_share: float) -> DataFrame:
    """Return tracking ids found in at least `min_share` of the rows that have one, with per-id and total row counts.

    A frequent-items sketch yields at most `2 / min_share` candidates with no false negatives. Only the candidates are
    counted individually, so the long tail of rare ids is never shuffled.
    """
    ids = traces.select(resolved_tracking_id(traces).alias("tracking_id")).dropna()
    sketch = ids.freqItems(["tracking_id"], min_share / 2)
    candidates = sketch.select(explode("tracking_id_freqItems").alias("suspect"))
    counts = (
        ids.join(broadcast(candidates), expr("tracking_id = suspect"), "left")
        .groupBy("suspect")
        .count()
    )
    return (
        counts.agg(
            expr("collect_list(struct(suspect, count)) AS counted"),
            expr("sum(count) AS total_rows"),
        )
        .selectExpr("inline(counted) AS (tracking_id, approx_rows)", "total_rows")
        .filter(f"tracking_id IS NOT NULL AND approx_rows >= total_rows * {min_share}")
    )


def conversation_groups(traces: DataFrame, scratch: Scratch) -> DataFrame:
    """Group tracking ids that share a trace, directly or transitively. Expects normalized traces.

    Each tracking id is returned with the smallest id in its connected component as `group_id`, and the `group_size`.
    """
    pairs = traces.filter("trace_id != '' AND tracking_id != ''").selectExpr(
        "trace_id", "tracking_id AS b"
    )
    pairs = scratch.keep(pairs)
    # An edge from each of a trace's tracking ids to its smallest one connects them without generating every pair.
    shared = (
        pairs.groupBy("trace_id")
        .agg(expr("min(b) AS a"), expr("max(b) AS greatest"))
        .filter("a != greatest")
    )
    edges = skew_safe_join(pairs, scratch.keep(shared), "trace_id", how="inner")
    members = scratch.keep(connected_components(edges, scratch))
    with_sizes = skew_safe_join(
        members, members.groupBy("component").agg(expr("count(*) AS size")), "component"
    )
    return skew_safe_join(
        pairs.selectExpr("b AS node").distinct(), with_sizes, "node"
    ).selectExpr(
        "node AS tracking_id",
        "coalesce(component, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
