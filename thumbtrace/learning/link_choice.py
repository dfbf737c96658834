"""Predict which trace in a conversation a feedback row refers to when it does not specify one.

The delay from trace to feedback is bucketed into a few bands, and the latest trace in each band is assumed to be its
most likely match. The best candidate overall is therefore the latest in some band, which takes one lookup per band to
find. This covers every candidate without joining each feedback row to all traces of a long conversation.
"""

from collections import Counter
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from thumbtrace.functions.times import SECOND, time_before
from thumbtrace.learning.classifier import ModelResult
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.preceding import with_preceding_trace
from thumbtrace.operators.traces import tracking_candidates
from thumbtrace.sources.scratch import Scratch

# Lower bound of each delay band, in microseconds. The first band holds traces that came after the feedback.
_UNBOUNDED = 2**61
_BAND_STARTS = [-_UNBOUNDED, 0, *(4**power * SECOND for power in range(1, 8))]
# A candidate's rank is the number of traces between it and the feedback, capped at `_MAX_RANK - 1`.
# Candidates that came after the feedback rank last, at `_MAX_RANK`.
_MAX_RANK = 4
# Each estimate is smoothed toward a coarser prior, which carries the weight of this many examples.
_PRIOR_WEIGHT = 20


def predict_trace_links(
    feedback: DataFrame, index: DataFrame, train_before: datetime, scratch: Scratch
) -> ModelResult:
    """Return `candidate_count` and `chosen_trace_id` for each multi-candidate row ingested at or after `train_before`.

    The model is trained on earlier feedback whose trace id matches one of its candidates, using only timing features.
    """
    candidates = scratch.keep(_get_band_candidates(feedback, index, scratch))
    is_train = col("ingested_at") < time_before(train_before, 0)
    scored = candidates.filter(~is_train).withColumn(
        "score", _match_probability(candidates.filter(is_train).filter("labelled"))
    )
    best_matches = scored.groupBy(
        "feedback_id", "match_count", "labelled", "trace_id", "latest_trace_id"
    ).agg(expr("max(struct(score, preceding)).preceding.trace_id AS chosen_trace_id"))
    metrics = best_matches.filter("labelled").agg(
        expr("count(*) AS held_out_rows"),
        expr("avg(int(chosen_trace_id = trace_id)) AS hit_rate"),
        expr("avg(int(latest_trace_id = trace_id)) AS latest_trace_hit_rate"),
    )
    predictions = best_matches.selectExpr(
        "feedback_id", "match_count AS candidate_count", "chosen_trace_id"
    )
    return ModelResult(predictions, metrics.first().asDict())


def _get_band_candidates(
    feedback: DataFrame, index: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each multi-candidate row, return the latest candidate per `band` as `preceding`, with its `rank`."""
    # Traces without a request time default to the Unix epoch, so they are treated as very old.
    request_time = expr(
        "coalesce(max(request_time), timestamp_seconds(0)) AS request_time"
    )
    candidates = scratch.keep(
        index.groupBy("tracking_id", "trace_id").agg(request_time)
    )
    df = feedback.select("feedback_id", "ingested_at", "tracking_id", "trace_id")
    df = skew_safe_join(
        df,
        tracking_candidates(candidates).filter("match_count > 1"),
        "tracking_id",
        how="inner",
    )
    df = skew_safe_join(
        df,
        candidates.selectExpr("tracking_id", "trace_id", "true AS labelled"),
        "tracking_id",
        "trace_id",
    )

    band_bounds = pairwise([*_BAND_STARTS, _UNBOUNDED])
    bands_sql = ", ".join(
        f"{band}, {start}L, {end}L" for band, (start, end) in enumerate(band_bounds)
    )
    probes = (
        scratch.keep(df.drop("latest_request_time"))
        .selectExpr(
            "*",
            f"stack({len(_BAND_STARTS)}, {bands_sql}) AS (band, least_delay, next_delay)",
        )
        .withColumn("at", expr("unix_micros(ingested_at) - least_delay"))
    )
    traces_before_feedback = F.max(expr("if(least_delay = 0, traces_so_far, 0)")).over(
        Window.partitionBy("feedback_id")
    )
    return (
        with_preceding_trace(probes, candidates)
        .withColumn("between", traces_before_feedback - col("traces_so_far"))
        .filter(
            "unix_micros(ingested_at) - unix_micros(preceding.request_time) < next_delay"
        )
        .withColumn(
            "rank",
            expr(f"if(band = 0, {_MAX_RANK}, least(`between`, {_MAX_RANK - 1}))"),
        )
    )


def _match_probability(train_df: DataFrame) -> Column:
    """Estimate a candidate's match probability by band and rank. Without training data, closer traces score higher."""
    hits, totals = Counter(), Counter()
    counts = train_df.groupBy("band", "rank").agg(
        expr("count_if(preceding.trace_id = trace_id)"), count("*")
    )
    for band, rank, hit_count, total_count in counts.collect():
        for key in (rank, (band, rank)):
            hits[key] += hit_count
            totals[key] += total_count

    def estimate_rate(key, prior: float) -> float:
        return (hits[key] + _PRIOR_WEIGHT * prior) / (totals[key] + _PRIOR_WEIGHT)

    rates = [
        [
            estimate_rate((band, rank), estimate_rate(rank, 0.5 ** (rank + 1)))
            for rank in range(_MAX_RANK + 1)
        ]
        for band in range(len(_BAND_STARTS))
    ]
    return lit(rates)[col("band")][col("rank").cast("int")]
