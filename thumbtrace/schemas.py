"""Schemas for all inputs and stored tables, and the allowed values of the link columns."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)
STRING_MAP = MapType(STRING, STRING)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Request metadata recorded by the server, excluding the body.
ENVELOPE_FIELDS = {
    "submission_id": BIGINT,
    "received_at": TIMESTAMP,
    "client_ip": STRING,
    "auth_header": STRING,
    "correlation_id": STRING,
}

# Client-supplied fields. `timestamp` stays a string until validated, because casting would lose its UTC offset.
PAYLOAD_FIELDS = {
    "schema_version": STRING,
    "tracking_id": STRING,
    "trace_id": STRING,
    "site_id": STRING,
    "user_id": STRING,
    "pims_id": STRING,
    "pims": STRING,
    "feedback_boolean": BOOLEAN,
    "feedback_score_1": DOUBLE,
    "feedback_score_2": DOUBLE,
    "feedback_comment_1": STRING,
    "feedback_comment_2": STRING,
    "timestamp": STRING,
    "source_app": STRING,
    "service_name": STRING,
    "consumer_id": STRING,
    "request_id": STRING,
}
REQUIRED_FIELDS = ("schema_version", "tracking_id", "pims", "timestamp")
SCORE_FIELDS = ("feedback_score_1", "feedback_score_2")
COMMENT_FIELDS = ("feedback_comment_1", "feedback_comment_2")

# Requests are processed in this order, regardless of their order in the input files.
ARRIVAL_ORDER = ("received_at", "submission_id")

SUBMISSIONS_SCHEMA = schema(**ENVELOPE_FIELDS, **PAYLOAD_FIELDS)
RAW_REQUESTS_SCHEMA = schema(**ENVELOPE_FIELDS, body=STRING)
# Submissions with their delivery batch number, which does not necessarily increase with arrival time.
SUBMISSION_BATCHES_SCHEMA = schema(**ENVELOPE_FIELDS, **PAYLOAD_FIELDS, batch_no=INT)

FEEDBACK_SCHEMA = schema(
    feedback_id=STRING,
    tracking_id=STRING,
    trace_id=STRING,
    site_id=STRING,
    user_id=STRING,
    pims_id=STRING,
    pims=STRING,
    feedback_boolean=BOOLEAN,
    feedback_score_1=DOUBLE,
    feedback_score_2=DOUBLE,
    feedback_comment_1=STRING,
    feedback_comment_2=STRING,
    timestamp=TIMESTAMP,
    schema_version=STRING,
    ingested_at=TIMESTAMP,
    source_app=STRING,
    service_name=STRING,
    consumer_id=STRING,
    request_id=STRING,
    payload_hash=STRING,
    link_mode=STRING,
    link_target_trace_id=STRING,
    link_window_seconds=INT,
    link_match_count=INT,
    link_reason=STRING,
    auth_subject=STRING,
    auth_scopes=STRING,
    is_valid=BOOLEAN,
    validation_errors=STRINGS,
)

# Unique key of a stored feedback row; sorts oldest first. A payload resubmitted after a purge is a new row.
FEEDBACK_KEY_COLUMNS = ("ingested_at", "feedback_id")

# The only mutable columns of a stored feedback row.
LINK_FIELDS = {
    "link_mode": STRING,
    "link_target_trace_id": STRING,
    "link_match_count": INT,
    "link_reason": STRING,
}
LINK_UPDATES_SCHEMA = schema(ingested_at=TIMESTAMP, feedback_id=STRING, **LINK_FIELDS)

# Values of `link_mode`.
TRACE_ID_MATCH = "trace_id_match"
EXACT_MATCH = "tracking_id_exact_match"
RECENT_MATCH = "tracking_id_recent_match"
NO_MATCH = "no_match"

# Values of `link_reason`. The suffix is appended for links created by reconciliation.
TRACE_ID_VERIFIED = "trace_id_verified"
TRACKING_ID_MATCH = "tracking_id_match"
MISSING_TRACKING_ID = "missing_tracking_id"
NO_TRACE_TABLE = "trace_table_unconfigured"
RECONCILED_SUFFIX = "_reconciled"

# The outcome of one request, produced by run `run_no`. `judged_at` is the arrival time used for rate limiting.
# `rejected_payload` is retained until purge request `purge_id` erases it. `ingested_at` comes from the stored payload.
OUTCOMES_SCHEMA = schema(
    submission_id=BIGINT,
    received_at=TIMESTAMP,
    judged_at=TIMESTAMP,
    run_no=INT,
    correlation_id=STRING,
    status_code=INT,
    error=STRING,
    details=STRINGS,
    retry_after=INT,
    warnings=STRINGS,
    rejected_payload=STRING,
    purge_id=BIGINT,
    feedback_id=STRING,
    was_duplicate=BOOLEAN,
    ingested_at=TIMESTAMP,
    **LINK_FIELDS,
)

# Requests admitted by an earlier run that may still count toward a rate limit.
QUOTA_USAGE_SCHEMA = schema(tier=STRING, quota_key=STRING, judged_at=TIMESTAMP)

TRACES_SCHEMA = schema(
    trace_id=STRING,
    tracking_id=STRING,
    tags=STRING_MAP,
    trace_metadata=STRING_MAP,
    request_time=TIMESTAMP,
    trace_state=STRING,
    execution_duration_ms=BIGINT,
    response_preview=STRING,
    logged_at=TIMESTAMP,
    batch_no=INT,
)
TRACE_INDEX_SCHEMA = schema(trace_id=STRING, tracking_id=STRING, request_time=TIMESTAMP)

PURGE_REQUESTS_SCHEMA = schema(
    purge_id=BIGINT,
    requested_at=TIMESTAMP,
    retention_days=INT,
    tracking_id=STRING,
    user_id=STRING,
    pims=STRING,
    dry_run=BOOLEAN,
)

SERVICE_LOGS_SCHEMA = schema(logged_at=TIMESTAMP, process_name=STRING, log_line=STRING)

# Log fields holding the duration of each stage of a linker micro-batch, in execution order.
LINKER_STAGES = (
    "merge_index_ms",
    "merge_feedback_trace_id_ms",
    "merge_feedback_tracking_id_ms",
    "reconcile_feedback_trace_id_ms",
    "reconcile_feedback_tracking_id_ms",
)
