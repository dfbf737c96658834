"""Reports on client traffic and the outcomes of validation, policy checks and rate limiting."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from thumbtrace.functions.envelope import quota_keys
from thumbtrace.functions.outcomes import ACCEPTED, rejected_quota_tier
from thumbtrace.functions.text import matching_labels, null_if_empty
from thumbtrace.functions.times import SECOND, utc_date
from thumbtrace.operators.policies import (
    policy_rejection,
    policy_warnings,
    has_warning_for,
)
from thumbtrace.operators.quotas import explode_quota_keys, tier_limit
from thumbtrace.operators.timeline import with_running_aggregates
from thumbtrace.operators.validation import validation_errors
from thumbtrace.settings import POLICY_MODES, IdValidationPolicies, RateLimits


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute the `total` of each service counter over the given outcomes."""
    return (
        _explode_counters(outcomes)
        .groupBy("counter_name")
        .agg(count("*").alias("total"))
    )


def daily_counters(outcomes: DataFrame) -> DataFrame:
    """Compute each counter's `day_total` and end-of-day `running_total` per UTC arrival date."""
    by_day = _explode_counters(outcomes).groupBy(
        utc_date("received_at").alias("outcome_date"), "counter_name"
    )
    running_total = F.sum("day_total").over(
        Window.partitionBy("counter_name").orderBy("outcome_date")
    )
    return by_day.agg(count("*").alias("day_total")).withColumn(
        "running_total", running_total
    )


def _explode_counters(outcomes: DataFrame) -> DataFrame:
    """Emit one row for each counter a request increments. Unparsable requests increment none."""
    error = col("error")
    warnings = col("warnings")
    static_names = matching_labels(
        {
            "accepted": col("status_code") == ACCEPTED,
            "dedup_hit": col("was_duplicate"),
            "validation_failed": error == "validation_failed",
            "policy_check_failed": error == "policy_check_failed",
            "trace_policy_rejected": error == "trace_id_policy_failed",
            "trace_policy_warn": has_warning_for("trace", warnings),
            "tracking_policy_rejected": error == "tracking_id_policy_failed",
            "tracking_policy_warn": has_warning_for("tracking", warnings),
        }
    )
    dynamic_names = array(
        concat(lit("rate_limited_"), rejected_quota_tier()),
        concat(lit("link_mode_"), "link_mode"),
    )
    names = explode(concat(static_names, dynamic_names))
    return outcomes.withColumn("counter_name", names).filter("counter_name IS NOT NULL")


def compare_policy_modes(submissions: DataFrame) -> DataFrame:
    """Count rejections, warnings and passes for each pair of policy modes. Expects the id issue columns."""

    def aggregate_outcomes(policies: IdValidationPolicies) -> Column:
        error = policy_rejection(policies)["error"]
        warnings = policy_warnings(policies)
        conditions = {
            "trace_rejected": error == "trace_id_policy_failed",
            "trace_warned": has_warning_for("trace", warnings),
            "tracking_rejected": error == "tracking_id_policy_failed",
            "tracking_warned": has_warning_for("tracking", warnings),
            "passed": isnull(error),
        }
        return struct(
            lit(policies.trace_mode).alias("trace_policy"),
            lit(policies.tracking_mode).alias("tracking_policy"),
            *(
                zeroifnull(F.sum(when(condition, row_count))).alias(name)
                for name, condition in conditions.items()
            ),
        )

    row_count = col("count")
    issue_counts = submissions.groupBy(
        "trace_issues", "tracking_issues", "uncheckable"
    ).count()
    mode_outcomes = [
        aggregate_outcomes(
            IdValidationPolicies(trace_mode=trace_mode, tracking_mode=tracking_mode)
        )
        for trace_mode, tracking_mode in product(POLICY_MODES, repeat=2)
    ]
    return issue_counts.agg(array(*mode_outcomes).alias("effects")).select(
        inline("effects")
    )


def errors_by_application(submissions: DataFrame) -> DataFrame:
    """Summarize validation errors per `source_app` and rule: frequency, affected users, and first and last seen."""
    app_totals = submissions.groupBy(col("source_app").alias("sender")).count()
    error_stats = (
        submissions.withColumn("message", explode(validation_errors()))
        .groupBy("source_app", "message")
        .agg(
            count("*").alias("failed_submissions"),
            count_distinct(null_if_empty("user_id")).alias("affected_users"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return error_stats.join(app_totals, expr("source_app <=> sender")).selectExpr(
        "source_app",
        "message",
        "failed_submissions",
        "failed_submissions / count AS failed_share",
        "affected_users",
        "first_seen",
        "last_seen",
    )


def peak_load(requests: DataFrame, quotas: RateLimits) -> DataFrame:
    """Find the peak sliding-window request count per IP address, token and user, as if no request were rejected.

    Each request increments its key's load on arrival and decrements it one microsecond after the window has elapsed.
    """
    expiry_micros = quotas.window_seconds * SECOND + 1
    load_deltas = explode_quota_keys(requests, quota_keys()).selectExpr(
        "tier",
        "quota_key",
        f"stack(2, unix_micros(received_at), 1, unix_micros(received_at) + {expiry_micros}, -1) AS (at, load)",
    )
    return (
        with_running_aggregates(load_deltas, ["quota_key"], load=F.sum)
        .groupBy("quota_key", "tier")
        .agg(
            expr("count(*) DIV 2 AS requests"),
            expr("max(struct(load, -at AS earliness)) AS peak"),
        )
        .select(
            "quota_key",
            "requests",
            expr("peak.load AS peak_requests"),
            expr("timestamp_micros(-peak.earliness) AS peak_at"),
            (col("peak.load") > tier_limit(quotas.limits)).alias("over_limit"),
        )
    )
