"""Admission checks that a request must pass before it is written to the feedback table.

Checks run in order: parsing, IP quota, token quota, validation, trace policy, tracking policy, user quota. The first
failure determines the response. The result is equivalent to processing the requests sequentially in arrival order.
"""

from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from thumbtrace.functions.envelope import correlation_id, quota_keys
from thumbtrace.functions.identity import (
    client_time,
    feedback_id,
    payload_hash,
    sorted_json,
    with_canonical_escapes,
)
from thumbtrace.functions.outcomes import (
    ACCEPTED,
    quota_rejection,
    rejected_quota_tier,
    rejection,
)
from thumbtrace.operators.deduplication import (
    find_stored_payloads,
    with_duplicate_status,
)
from thumbtrace.operators.gates import STORED_PAYLOAD
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.linking import link_at_ingest
from thumbtrace.operators.parsing import parse_bodies
from thumbtrace.operators.policies import (
    policy_rejection,
    policy_warnings,
    with_duplicate_issue,
    with_id_issues,
)
from thumbtrace.operators.quotas import TieredRateLimiter, explode_quota_keys
from thumbtrace.operators.traces import TraceLookups
from thumbtrace.operators.uniqueness import stored_under_uniqueness
from thumbtrace.operators.validation import validate
from thumbtrace.schemas import (
    ARRIVAL_ORDER,
    FEEDBACK_SCHEMA,
    LINK_FIELDS,
    OUTCOMES_SCHEMA,
    PAYLOAD_FIELDS,
    QUOTA_USAGE_SCHEMA,
)
from thumbtrace.settings import STRICT, WARN, IdValidationPolicies, RateLimits
from thumbtrace.sources.scratch import Scratch

_REQUEST_COLUMNS = (*ARRIVAL_ORDER, "judged_at", "correlation_id")
# The only columns the checks need from a valid request. Excludes comment text to keep shuffles small.
_NARROW_COLUMNS = (
    *ARRIVAL_ORDER,
    "judged_at",
    "trace_id",
    "tracking_id",
    "pims",
    "user_id",
    "user_key",
    "payload_hash",
)
# Unique key of an evaluated request: its bucket key, plus a row number to distinguish rows that share an ID.
_ROW_KEY = ("bucket_key", "row_no")
# Rows per bucket: enough to justify the task overhead, but few enough to sort in memory.
_SMALL_BUCKET, _LARGE_BUCKET = 5_000, 125_000


class AdmissionResult(NamedTuple):
    """One outcome per request, plus the `accepted` requests with their `payload_hash` and `bucket_key`."""

    outcomes: DataFrame
    accepted: DataFrame

    @classmethod
    def earlier(cls, prechecked: DataFrame, outcomes: DataFrame) -> Self:
        """Rebuild the admission result for these requests from their existing outcomes."""
        accepted = prechecked.join(
            outcomes.filter(col("status_code") == ACCEPTED),
            "submission_id",
            "left_semi",
        )
        return cls(
            outcomes,
            with_payload_digest(accepted, col("is_valid")).withColumn(
                "bucket_key", col("submission_id")
            ),
        )


def hash_auth_tokens(requests: DataFrame) -> DataFrame:
    """Replace the authorization header with a hashed `token_key`. Call this before writing requests anywhere."""
    if "auth_header" not in requests.columns:
        return requests
    return requests.withColumn("token_key", quota_keys()["token"]).drop("auth_header")


def precheck_requests(requests: DataFrame) -> DataFrame:
    """Derive the columns that depend only on the request itself: payload, errors and quota keys.

    Requests must have passed through `hash_auth_tokens` and have either a JSON `body` or the payload columns. The
    quota key is null for any tier that the request cannot reach.
    """
    keys = quota_keys()
    requests = requests.withColumn("ip_key", keys["ip"]).drop("client_ip")
    if "body" in requests.columns:
        parsed = parse_bodies(requests)
    else:
        parsed = requests.selectExpr("*", "string(NULL) AS parse_error")
    key_columns = {
        **{
            name: when(isnull("parse_error"), col(name))
            for name in ("ip_key", "token_key")
        },
        "user_key": when(col("is_valid"), keys["user"]),
    }
    return validate(parsed).withColumns(key_columns)


def with_payload_digest(requests: DataFrame, condition: Column) -> DataFrame:
    """Add a 32-byte binary `payload_hash` where `condition` holds. Hex would double its size in every shuffle."""
    digest = unhex(
        payload_hash(transform(array(sorted_json()), with_canonical_escapes)[0])
    )
    return requests.withColumn("payload_hash", when(condition, digest))


def decide_admission(
    prechecked: DataFrame,
    feedback: DataFrame,
    traces: TraceLookups | None,
    quotas: RateLimits | None,
    policies: IdValidationPolicies,
    scratch: Scratch,
    spent: DataFrame | None = None,
) -> AdmissionResult:
    """Accept or reject each prechecked request, given the stored feedback and the quota `spent` by earlier runs.

    `prechecked` is read several times, so it should be materialized first. Rate limiting is skipped without `quotas`.
    Payloads are shuffled once, into buckets, and joined to their rejections there. Deduplication and linking use only
    the IDs of accepted requests, and their results are joined back to the buckets.
    """
    valid = (
        with_payload_digest(prechecked, col("is_valid"))
        .filter("is_valid")
        .select(*_NARROW_COLUMNS)
    )
    rate_limiter = None
    if quotas:
        rate_limiter = TieredRateLimiter(
            prechecked,
            _quota_key_columns(),
            quotas.limits,
            quotas.window_seconds,
            scratch,
            spent,
        )
        rate_limiter.apply("ip")
        rate_limiter.apply("token")

    if traces and policies.trace_max_age_seconds:
        # Materialize the trace lookup because both the age check and linking read it.
        traces = traces._replace(times=scratch.keep(traces.times))
    within_quota = (
        _exclude_requests(valid, rate_limiter.refusals) if rate_limiter else valid
    )
    checked = _check_ids(
        within_quota, feedback, traces, policies, rate_limiter, scratch
    )
    rejections = checked.select(
        "submission_id", policy_rejection(policies).alias("rejection")
    )
    rejections = rejections.filter("rejection IS NOT NULL")
    if rate_limiter:
        rate_limiter.apply("user", rejected=rejections)
        rate_limit_rejection = quota_rejection(col("refused_by"), col("retry_after"))
        rejections = rejections.union(
            rate_limiter.refusals.select("submission_id", rate_limit_rejection)
        )

    bucketed = _bucket_with_rejections(prechecked, rejections, scratch)
    accepted = bucketed.filter("error IS NULL").select(
        *_ROW_KEY, *_REQUEST_COLUMNS, *PAYLOAD_FIELDS, "payload_hash"
    )
    hashes = accepted.select(*_ROW_KEY, *ARRIVAL_ORDER, "payload_hash")
    duplicate_status = with_duplicate_status(
        hashes, find_stored_payloads(hashes, _with_binary_hash(feedback))
    )
    duplicates = duplicate_status.filter("was_duplicate IS NOT FALSE").select(
        *_ROW_KEY, "was_duplicate", "ingested_at"
    )
    warn_on_collisions = policies.uniqueness_mode == WARN
    enriched = _join_as_struct(
        bucketed,
        scratch.keep(duplicates) if warn_on_collisions else duplicates,
        "receipt",
    )
    if warn_on_collisions:
        newly_stored = enriched.filter("error IS NULL AND receipt IS NULL")
        checked = with_duplicate_issue(
            checked, policies.uniqueness_seconds, feedback, newly_stored
        )

    links = link_at_ingest(
        accepted.select(*_ROW_KEY, "trace_id", "tracking_id"), traces
    )
    outcomes = _build_responses(
        _join_as_struct(enriched, links.select(*_ROW_KEY, *LINK_FIELDS), "link")
    )
    outcomes = outcomes.selectExpr(
        "*", "int(NULL) AS run_no", "bigint(NULL) AS purge_id"
    )
    warnings = _empty_string_array()
    if policies.has_checks and WARN in (policies.trace_mode, policies.tracking_mode):
        request_warnings = checked.select(
            "submission_id", policy_warnings(policies).alias("warnings")
        )
        outcomes = _join_by_submission_id(
            outcomes, request_warnings.filter("size(warnings) > 0"), "left"
        )
        warnings = coalesce("warnings", warnings)
    outcomes = outcomes.withColumns(
        {"warnings": warnings, "correlation_id": correlation_id()}
    )
    return AdmissionResult(outcomes.select(OUTCOMES_SCHEMA.names), accepted)


def build_feedback_rows(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build a feedback table row for each non-duplicate request from `AdmissionResult.accepted`."""
    non_duplicates = outcomes.filter("NOT was_duplicate").select(
        "submission_id", *LINK_FIELDS
    )
    joined = _join_by_submission_id(
        requests.select("bucket_key", *ARRIVAL_ORDER, *PAYLOAD_FIELDS, "payload_hash"),
        non_duplicates,
        "inner",
    )
    id_columns = {
        "payload_hash": _hex_hash(),
        "feedback_id": feedback_id(_hex_hash()),
        "is_valid": lit(True),
    }
    time_columns = {"timestamp": client_time(), "ingested_at": col("received_at")}
    return joined.withColumns(id_columns | time_columns).to(FEEDBACK_SCHEMA)


def get_quota_usage(prechecked: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the quota each request consumed per tier. Quota is not refunded when a later check rejects it."""
    rejected = outcomes.filter(col("status_code") != ACCEPTED)
    rejection_reasons = rejected.select(
        "submission_id", "error", rejected_quota_tier().alias("refused_by")
    )
    attempts = explode_quota_keys(prechecked, _quota_key_columns(), "judged_at").join(
        rejection_reasons, "submission_id", "left"
    )
    passed_tier = "error IS NULL OR (tier != 'user' AND coalesce(refused_by, '') NOT IN ('ip', tier))"
    return attempts.filter(passed_tier).select(QUOTA_USAGE_SCHEMA.names)


def _quota_key_columns() -> dict[str, Column]:
    return {tier: col(f"{tier}_key") for tier in RateLimits().limits}


def _check_ids(
    valid: DataFrame,
    feedback: DataFrame,
    traces: TraceLookups | None,
    policies: IdValidationPolicies,
    rate_limiter: TieredRateLimiter | None,
    scratch: Scratch,
) -> DataFrame:
    """Add every ID issue that can reject a request. In `warn` mode, collisions are detected later at lower cost."""
    if not policies.has_checks:
        return with_id_issues(valid, traces, policies)
    if policies.uniqueness_mode != STRICT:
        return scratch.keep(
            with_id_issues(
                valid.drop("judged_at", "user_key", "payload_hash"), traces, policies
            )
        )

    checked = with_id_issues(
        _with_payload_ids(scratch.keep(valid), feedback), traces, policies
    )
    checked = scratch.keep(checked.drop("trace_id"))
    candidates = checked.filter(isnull(policy_rejection(policies)))
    candidates = candidates.select(
        *ARRIVAL_ORDER,
        "judged_at",
        "tracking_id",
        "pims",
        "user_id",
        "user_key",
        "payload",
    )
    stored = stored_under_uniqueness(
        candidates, feedback, policies.uniqueness_seconds, scratch, rate_limiter
    )
    checked = with_duplicate_issue(
        checked, policies.uniqueness_seconds, feedback, stored
    )
    return scratch.keep(
        checked.select(
            "submission_id", "trace_issues", "tracking_issues", "uncheckable"
        )
    )


def _with_payload_ids(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Replace `payload_hash` with the `payload` ID that `stored_under_uniqueness` expects.

    A new payload that occurs only once needs no ID, which keeps its incompressible digest out of later shuffles.
    """
    stored = find_stored_payloads(requests, _with_binary_hash(feedback))
    payload_counts = (
        requests.groupBy("payload_hash").count().join(stored, "payload_hash", "left")
    )
    duplicates = payload_counts.filter("count > 1 OR stored_at IS NOT NULL")
    duplicates = duplicates.select(
        "payload_hash", isnotnull("stored_at").alias("is_stored")
    )
    payload_id = when(col("is_stored"), STORED_PAYLOAD).when(
        ~col("is_stored"), base64("payload_hash")
    )
    return (
        skew_safe_join(requests, duplicates, "payload_hash")
        .withColumn("payload", payload_id)
        .drop("payload_hash", "is_stored")
    )


def _bucket_with_rejections(
    prechecked: DataFrame, rejections: DataFrame, scratch: Scratch
) -> DataFrame:
    """Bucket the requests and add rejection fields. Accepted requests get nulls there, plus a `payload_hash`."""
    row_count = prechecked.count()
    parallelism = prechecked.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        ceil(row_count / _LARGE_BUCKET),
        min(parallelism, row_count // _SMALL_BUCKET + 1),
    )
    partitioned = prechecked.repartition(num_buckets, "submission_id").withColumn(
        "row_no", monotonically_increasing_id()
    )
    partitioned = partitioned.withColumn(
        "bucket_key", coalesce("submission_id", "row_no")
    )
    first_failure = coalesce(
        when(isnotnull("parse_error"), rejection("parse_failed", array("parse_error"))),
        col("rejection"),
        when(
            ~col("is_valid"), rejection("validation_failed", col("validation_errors"))
        ),
    )
    # Force a sort-merge join: rejections compress so well that Spark would broadcast millions based on file size.
    evaluated = partitioned.join(
        rejections.hint("merge"), "submission_id", "left"
    ).withColumn("rejection", first_failure)
    body_columns = (
        [when(isnotnull("rejection"), col("body")).alias("body")]
        if "body" in prechecked.columns
        else []
    )
    evaluated = with_payload_digest(evaluated, isnull("rejection"))
    evaluated = evaluated.select(
        *_ROW_KEY,
        *_REQUEST_COLUMNS,
        *PAYLOAD_FIELDS,
        *body_columns,
        "rejection.*",
        "payload_hash",
    )
    return scratch.keep_bucketed(evaluated, "bucket_key", num_buckets)


def _join_by_submission_id(
    bucketed: DataFrame, other: DataFrame, how: str
) -> DataFrame:
    """Join on `submission_id` without shuffling the bucketed side."""
    other = other.withColumnRenamed("submission_id", "other_id").hint("merge")
    return bucketed.join(
        other, expr("bucket_key = other_id AND submission_id IS NOT NULL"), how
    ).drop("other_id")


def _join_as_struct(bucketed: DataFrame, other: DataFrame, name: str) -> DataFrame:
    """Left join on the row key, adding the non-key columns of `other` as a struct that is null for unmatched rows."""
    struct_column = struct(
        *(column for column in other.columns if column not in _ROW_KEY)
    ).alias(name)
    other = other.select(
        col("bucket_key").alias("noted_key"),
        col("row_no").alias("noted_row"),
        struct_column,
    )
    # Compare row numbers by subtraction: a second equi-join key would make Spark shuffle the bucketed side.
    join_condition = expr("bucket_key = noted_key AND row_no - noted_row = 0")
    return bucketed.join(other.hint("merge"), join_condition, "left").drop(
        "noted_key", "noted_row"
    )


def _build_responses(evaluated: DataFrame) -> DataFrame:
    """Build the response to each request. Accepted requests have a `link`, and duplicates also have a `receipt`."""
    is_accepted = isnull("error")
    raw_payload = (
        col("body") if "body" in evaluated.columns else to_json(struct(*PAYLOAD_FIELDS))
    )
    new_receipt = struct(
        lit(False).alias("was_duplicate"), col("received_at").alias("ingested_at")
    )
    response_columns = {
        "status_code": coalesce("status_code", lit(ACCEPTED)),
        "details": when(is_accepted, _empty_string_array()).otherwise(col("details")),
        "rejected_payload": when(~is_accepted, raw_payload),
        "feedback_id": feedback_id(_hex_hash()),
        "receipt": coalesce("receipt", when(is_accepted, new_receipt)),
    }
    return evaluated.withColumns(response_columns).select("*", "receipt.*", "link.*")


def _with_binary_hash(feedback: DataFrame) -> DataFrame:
    """Convert stored hashes to binary. Drop rows whose hash is not 64 lowercase hex digits, as no request can match."""
    well_formed = feedback.filter(col("payload_hash").rlike(r"\A[0-9a-f]{64}\z"))
    return well_formed.withColumn("payload_hash", unhex("payload_hash"))


def _hex_hash() -> Column:
    return lower(F.hex("payload_hash"))


def _exclude_requests(requests: DataFrame, excluded: DataFrame) -> DataFrame:
    return requests.join(excluded.select("submission_id"), "submission_id", "left_anti")


def _empty_string_array() -> Column:
    return array().cast("array<string>")
