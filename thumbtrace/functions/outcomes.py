"""Status codes and rejection structs for request outcomes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    lit,
    struct,
    substring_index,
    when,
)

ACCEPTED = 200

# HTTP status code for each error returned to clients.
STATUS_CODES = {
    "parse_failed": 422,
    "rate_limited": 429,
    "validation_failed": 400,
    "policy_check_failed": 500,
    "trace_id_policy_failed": 400,
    "tracking_id_policy_failed": 400,
}


def rejection(error: str, details: Column, retry_after: Column | None = None) -> Column:
    """Build a struct of `status_code`, `error`, `details` and `retry_after`."""
    return struct(
        lit(STATUS_CODES[error]).alias("status_code"),
        lit(error).alias("error"),
        details.alias("details"),
        (lit(None) if retry_after is None else retry_after)
        .cast("int")
        .alias("retry_after"),
    )


def quota_rejection(tier: Column, retry_after: Column) -> Column:
    """Build the rejection for a request that exceeded a quota tier's rate limit."""
    return rejection(
        "rate_limited", array(concat(tier, lit(" limit exceeded"))), retry_after
    )


def rejected_quota_tier() -> Column:
    """Extract the quota tier from a rate-limited outcome. Return null for other outcomes."""
    return when(
        col("error") == "rate_limited", substring_index(get("details", 0), " ", 1)
    )
