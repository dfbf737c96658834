"""Reports on user ratings of model responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from thumbtrace.functions.text import is_non_empty, null_if_empty
from thumbtrace.functions.times import utc_monday
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.reduction import max_per_key
from thumbtrace.operators.validation import score_in_range
from thumbtrace.schemas import FEEDBACK_KEY_COLUMNS, NO_MATCH, SCORE_FIELDS

_CALL_COLUMNS = (
    "model",
    "prompt_version",
    "request_time",
    "trace_state",
    "execution_duration_ms",
)
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def select_ratings(feedback: DataFrame) -> DataFrame:
    """Select the rating columns of linked feedback, with the linked trace id aliased as `trace_id`."""
    return feedback.filter(col("link_mode") != NO_MATCH).selectExpr(
        "feedback_id",
        "ingested_at",
        "pims",
        "link_mode",
        "feedback_boolean",
        *SCORE_FIELDS,
        "link_target_trace_id AS trace_id",
    )


def rated_calls(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Join each linked feedback row to the model call it rates, dropping rows with no matching call."""
    ratings = select_ratings(feedback)
    joined = skew_safe_join(ratings, calls, "trace_id", how="inner")
    return joined.select(*ratings.columns, *_CALL_COLUMNS)


def model_scores(feedback: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute rating counts and mean scores per model and prompt version, weighting all feedback rows equally."""
    metrics = {
        "positive_rate": col("feedback_boolean").cast("double"),
        "mean_score_1": _valid_score("feedback_score_1"),
        "mean_score_2": _valid_score("feedback_score_2"),
    }
    per_trace = (
        select_ratings(feedback)
        .groupBy("trace_id")
        .agg(
            count("*").alias("rows"),
            *(F.sum(value).alias(f"{name}_sum") for name, value in metrics.items()),
            *(count(value).alias(f"{name}_count") for name, value in metrics.items()),
        )
    )
    return (
        calls.join(per_trace, "trace_id", "left")
        .groupBy("model", "prompt_version")
        .agg(
            expr("count(*) AS trace_count"),
            expr("count(rows) AS rated_traces"),
            expr("coalesce(sum(rows), 0) AS feedback_rows"),
            *(
                expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
                for name in metrics
            ),
        )
    )


def satisfaction_rollup(feedback: DataFrame) -> DataFrame:
    """Roll up ratings per site, per system and overall, counting only each user's latest feedback on a response."""
    has_dedup_key = is_non_empty("user_id") & is_non_empty("link_target_trace_id")
    latest_feedback = max_per_key(
        feedback.withColumn("stands_alone", when(~has_dedup_key, col("feedback_id"))),
        ["pims", "user_id", "link_target_trace_id", "stands_alone"],
        [*FEEDBACK_KEY_COLUMNS, "site_id", "feedback_boolean", "feedback_score_1"],
    )
    totals = latest_feedback.rollup("pims", "site_id").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'site' WHEN 1 THEN 'system' ELSE 'all' END AS grain"
        ),
        expr("count(*) AS opinions"),
        expr("count_if(feedback_boolean) AS thumbs_up"),
        expr("count_if(NOT feedback_boolean) AS thumbs_down"),
        avg(_valid_score("feedback_score_1")).alias("mean_score_1"),
    )
    # Spark's rollup emits no grand total for empty input. Add a zero row as a fallback; max() keeps any real total.
    zero_row = feedback.sparkSession.sql(
        "SELECT 'all' AS grain, 0L AS opinions, 0L AS thumbs_up, 0L AS thumbs_down"
    )
    metrics = (
        F.max(name).alias(name)
        for name in ("opinions", "thumbs_up", "thumbs_down", "mean_score_1")
    )
    return (
        totals.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("grain", "pims", "site_id")
        .agg(*metrics)
    )


def estimate_reach(feedback: DataFrame) -> DataFrame:
    """Estimate distinct users and conversations per system and week, merging the sketches for all-time totals."""
    id_columns = {"approx_users": "user_id", "approx_conversations": "tracking_id"}
    weekly = feedback.groupBy(
        "pims", utc_monday("ingested_at").cast("string").alias("week")
    ).agg(
        count("*").alias("feedback_rows"),
        *(
            hll_sketch_agg(null_if_empty(column), _SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    return (
        weekly.withColumn("period", expr("explode(array(week, 'all'))"))
        .groupBy("pims", "period")
        .agg(
            F.sum("feedback_rows").alias("feedback_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )


def _valid_score(name: str) -> Column:
    return when(score_in_range(name), col(name))
