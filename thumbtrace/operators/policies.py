"""Id validation policies: detect issues with a submission's ids and map them to rejections or warnings."""

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from thumbtrace.functions.outcomes import rejection
from thumbtrace.functions.text import is_non_empty, matches_at_start
from thumbtrace.functions.times import SECOND, micros_between
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.traces import TraceLookups
from thumbtrace.operators.uniqueness import with_last_collision
from thumbtrace.schemas import NO_TRACE_TABLE
from thumbtrace.settings import OFF, STRICT, WARN, IdValidationPolicies


def require_valid_pattern(spark: SparkSession, pattern: str | None) -> None:
    """Fail fast on an invalid regex. The check runs in Spark because the pattern must be valid in Spark's dialect."""
    if not pattern:
        return
    try:
        spark.sql(
            "SELECT text RLIKE :pattern FROM VALUES ('') AS probe(text)",
            {"pattern": pattern},
        ).first()
    except PySparkException as error:
        raise ValueError(f"not a regular expression: {pattern!r}") from error


def with_format_issues(
    submissions: DataFrame, trace_pattern: str | None, tracking_pattern: str | None
) -> DataFrame:
    """Add `trace_issue` and `tracking_issue`, null unless that id fails its pattern. A missing trace id passes."""

    def fails_pattern(col_name: str, pattern: str | None) -> Column:
        require_valid_pattern(submissions.sparkSession, pattern)
        return ~matches_at_start(col(col_name), pattern) if pattern else lit(False)

    return submissions.withColumns(
        {
            "trace_issue": when(
                is_non_empty("trace_id") & fails_pattern("trace_id", trace_pattern),
                "trace_id_format_invalid",
            ),
            "tracking_issue": when(
                fails_pattern("tracking_id", tracking_pattern),
                "tracking_id_format_invalid",
            ),
        }
    )


def with_trace_age(
    submissions: DataFrame, traces: TraceLookups, max_age_seconds: int | None
) -> DataFrame:
    """Add the referenced trace's `trace_time`, its `age_seconds` on arrival, and `age_issue` (null without a max age)."""
    age_micros = micros_between("trace_time", "received_at")
    issue = lit(None).cast("string")
    if max_age_seconds:
        issue = (
            when(~is_non_empty("trace_id"), issue)
            .when(isnull("trace_time"), "trace_id_not_found")
            .when(age_micros > max_age_seconds * SECOND, "trace_id_too_old")
        )
    joined = skew_safe_join(submissions, traces.times, "trace_id")
    return joined.withColumns({"age_seconds": age_micros / SECOND, "age_issue": issue})


def with_id_issues(
    submissions: DataFrame, traces: TraceLookups | None, policies: IdValidationPolicies
) -> DataFrame:
    """Add the arrays `trace_issues` and `tracking_issues` for the checks that do not depend on stored feedback.

    `uncheckable` is true if the trace age check is required but no trace log is available.
    """
    checked = with_format_issues(
        submissions, policies.trace_pattern, policies.tracking_pattern
    )
    age_check_enabled = policies.trace_mode != OFF and bool(
        policies.trace_max_age_seconds
    )
    trace_issue_cols = ["trace_issue"]
    if age_check_enabled and traces is not None:
        checked = with_trace_age(checked, traces, policies.trace_max_age_seconds)
        trace_issue_cols.append("age_issue")
    return checked.select(
        *submissions.columns,
        array_compact(array(*trace_issue_cols)).alias("trace_issues"),
        array_compact(array("tracking_issue")).alias("tracking_issues"),
        (is_non_empty("trace_id") & lit(age_check_enabled and traces is None)).alias(
            "uncheckable"
        ),
    )


def with_duplicate_issue(
    submissions: DataFrame,
    window_seconds: int | None,
    feedback: DataFrame,
    newly_stored: DataFrame | None = None,
) -> DataFrame:
    """Append a duplicate issue to `tracking_issues` if the conversation has feedback stored within the window."""
    issue = when(isnotnull("last_collision_at"), "tracking_id_recent_duplicate")
    return (
        with_last_collision(submissions, window_seconds, feedback, newly_stored)
        .withColumn(
            "tracking_issues", array_compact(array_append("tracking_issues", issue))
        )
        .drop("last_collision_at")
    )


def policy_rejection(policies: IdValidationPolicies) -> Column:
    """Return the rejection caused by a submission's issues, or null. The trace policy takes precedence."""
    rejections = [
        when(
            col("uncheckable"),
            rejection("policy_check_failed", array(lit(NO_TRACE_TABLE))),
        )
    ]
    for id_type, mode in (
        ("trace", policies.trace_mode),
        ("tracking", policies.tracking_mode),
    ):
        if mode == STRICT:
            issues = col(f"{id_type}_issues")
            rejections.append(
                when(size(issues) > 0, rejection(f"{id_type}_id_policy_failed", issues))
            )
    return coalesce(*rejections)


def policy_warnings(policies: IdValidationPolicies) -> Column:
    """Return the issues reported as warnings. Trace warnings are kept even if the tracking policy then rejects."""
    no_warnings = array().cast("array<string>")
    rejected_early = col("uncheckable") | (
        lit(policies.trace_mode == STRICT) & (size("trace_issues") > 0)
    )
    return when(rejected_early, no_warnings).otherwise(
        concat(
            col("trace_issues") if policies.trace_mode == WARN else no_warnings,
            col("tracking_issues") if policies.tracking_mode == WARN else no_warnings,
        )
    )


def has_warning_for(id_type: str, warnings: Column) -> Column:
    """Return whether any warning concerns the given id type, `trace` or `tracking`."""
    return exists(warnings, lambda warning: warning.startswith(f"{id_type}_id_"))
