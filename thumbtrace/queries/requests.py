"""Queries that run each check of the submit job independently."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from thumbtrace.functions.envelope import correlation_id, quota_keys
from thumbtrace.functions.text import is_non_empty
from thumbtrace.operators import policies
from thumbtrace.operators.deduplication import (
    with_feedback_ids,
    find_stored_payloads,
    with_duplicate_status,
)
from thumbtrace.operators.quotas import with_effective_time, rate_limit
from thumbtrace.operators.traces import TraceLookups
from thumbtrace.operators.uniqueness import stored_under_uniqueness, with_last_collision
from thumbtrace.operators.validation import filter_valid
from thumbtrace.plans import triage
from thumbtrace.queries.dataset import Dataset
from thumbtrace.reports import traffic
from thumbtrace.schemas import ARRIVAL_ORDER, PAYLOAD_FIELDS
from thumbtrace.settings import STRICT, IdValidationPolicies, RateLimits
from thumbtrace.sources.inputs import repartition_for_parallelism

ALL_CHECKS = IdValidationPolicies(
    trace_pattern=r"^trace-[0-9]+$",
    trace_max_age_seconds=3600,
    tracking_pattern=r"track-[0-9]+",
    uniqueness_seconds=3600,
)
_QUOTAS = RateLimits()
_CONVERSATION_COLUMNS = (*ARRIVAL_ORDER, "tracking_id", "pims", "user_id")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw request body and return its typed payload or parse error."""
    data = Dataset(spark, data_dir)
    parsed = triage.triage_bodies(data.raw_requests, data.scratch.path("requests"))
    return parsed.select("submission_id", "parse_error", *PAYLOAD_FIELDS)


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validity flag and all validation errors for each submission."""
    data = Dataset(spark, data_dir)
    validated = triage.triage_submissions(
        data.submissions, data.scratch.path("submissions")
    )
    return validated.select("submission_id", "is_valid", "validation_errors")


def payload_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical payload, payload hash and feedback ID of each valid submission."""
    submissions = _submissions_with_ids(Dataset(spark, data_dir))
    return submissions.select(
        "submission_id", "canonical_payload", "payload_hash", "feedback_id"
    )


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid submission's feedback ID and whether it duplicates a stored or earlier payload."""
    data = Dataset(spark, data_dir)
    hashed = data.scratch.keep(
        _submissions_with_ids(data).select(
            *ARRIVAL_ORDER, "payload_hash", "feedback_id"
        )
    )
    return with_duplicate_status(
        hashed, find_stored_payloads(hashed, data.feedback)
    ).drop("received_at", "payload_hash")


def known_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted payloads that already exist in the feedback table, with their first ingestion time."""
    data = Dataset(spark, data_dir)
    return find_stored_payloads(
        data.scratch.keep(_submissions_with_ids(data).select("payload_hash")),
        data.feedback,
    )


def known_payload_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submitted payloads that may already be stored, using a Bloom filter of the stored hashes."""
    data = Dataset(spark, data_dir)
    bloom_filter_path = data.scratch.path("hash_summary")
    triage.write_hash_bloom_filter(data.feedback, bloom_filter_path)
    return triage.probe_payload_hashes(data.submissions, bloom_filter_path)


def request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP, token and user quota keys and the correlation ID of each submission."""
    return Dataset(spark, data_dir).submissions.select(
        "submission_id",
        *(key.alias(f"{tier}_key") for tier, key in quota_keys().items()),
        is_non_empty("correlation_id").alias("correlation_supplied"),
        correlation_id().alias("correlation_id"),
    )


def sliding_window_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the per-IP rate limit and return each decision with its retry delay in seconds."""
    data = Dataset(spark, data_dir)
    key = quota_keys()["ip"]
    decisions = rate_limit(
        data.submissions,
        {"ip": key},
        _QUOTAS.limits,
        _QUOTAS.window_seconds,
        data.scratch,
    )
    admitted = isnull("refused_by")
    return decisions.select(
        "submission_id",
        key.alias("quota_key"),
        admitted.alias("admitted"),
        "retry_after",
    )


def tiered_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the IP, token and user rate limits in order and return which tier, if any, rejects each submission."""
    data = Dataset(spark, data_dir)
    decisions = rate_limit(
        data.submissions,
        quota_keys(),
        _QUOTAS.limits,
        _QUOTAS.window_seconds,
        data.scratch,
    )
    return decisions.select("submission_id", "refused_by", "retry_after")


def quota_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak requests per minute for each IP, token and user, and whether the peak exceeds the limit."""
    return traffic.peak_load(Dataset(spark, data_dir).submissions, _QUOTAS)


def id_format_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trace IDs and tracking IDs that do not match the expected format."""
    submissions = Dataset(spark, data_dir).submissions
    checked = policies.with_format_issues(
        submissions, ALL_CHECKS.trace_pattern, ALL_CHECKS.tracking_pattern
    )
    return checked.select("submission_id", "trace_issue", "tracking_issue")


def trace_age_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each claimed trace and flag traces that are unknown or over an hour old."""
    data = Dataset(spark, data_dir)
    claims = data.submissions.filter("trace_id != ''")
    trace_ages = policies.with_trace_age(
        claims, TraceLookups.of(data.traces), ALL_CHECKS.trace_max_age_seconds
    )
    return trace_ages.selectExpr(
        "submission_id", "trace_time", "age_seconds", "age_issue AS issue"
    )


def tracking_recent_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submissions with feedback stored for the same conversation and sender in the preceding hour."""
    data = Dataset(spark, data_dir)
    checked = with_last_collision(
        data.submissions.select(*_CONVERSATION_COLUMNS),
        ALL_CHECKS.uniqueness_seconds,
        data.feedback,
    )
    return checked.selectExpr(
        "submission_id",
        "last_collision_at IS NOT NULL AS recent_duplicate",
        "last_collision_at AS last_ingested_at",
    )


def tracking_uniqueness_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission decisions under a limit of one submission per hour per conversation, system and user."""
    data = Dataset(spark, data_dir)
    window_seconds = ALL_CHECKS.uniqueness_seconds
    submissions = with_effective_time(
        data.submissions.selectExpr(*_CONVERSATION_COLUMNS, "string(NULL) AS payload")
    )
    admitted = stored_under_uniqueness(
        submissions, data.feedback, window_seconds, data.scratch
    )
    return with_last_collision(
        submissions, window_seconds, data.feedback, admitted
    ).selectExpr(
        "submission_id",
        "last_collision_at IS NULL AS admitted",
        "last_collision_at AS blocked_since",
    )


def policy_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid submission's response under a strict trace policy and a warn-only tracking policy."""
    policy_config = replace(ALL_CHECKS, trace_mode=STRICT)
    decisions = _with_all_issues(Dataset(spark, data_dir)).withColumns(
        {
            "rejection": policies.policy_rejection(policy_config),
            "warnings": policies.policy_warnings(policy_config),
        }
    )
    return decisions.selectExpr(
        "submission_id",
        "rejection.error",
        "coalesce(rejection.details, array()) AS details",
        "warnings",
    )


def policy_mode_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid submissions that each combination of policy modes would reject, warn about and pass."""
    return traffic.compare_policy_modes(_with_all_issues(Dataset(spark, data_dir)))


def validation_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation errors by client application and rule."""
    return traffic.errors_by_application(Dataset(spark, data_dir).submissions)


def _submissions_with_ids(data: Dataset) -> DataFrame:
    return with_feedback_ids(repartition_for_parallelism(data.submissions))


def _with_all_issues(data: Dataset) -> DataFrame:
    valid = data.scratch.keep(
        filter_valid(data.submissions).select(*_CONVERSATION_COLUMNS, "trace_id")
    )
    checked = policies.with_id_issues(valid, TraceLookups.of(data.traces), ALL_CHECKS)
    return policies.with_duplicate_issue(
        checked, ALL_CHECKS.uniqueness_seconds, data.feedback
    )
