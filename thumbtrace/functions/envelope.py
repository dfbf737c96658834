"""Quota keys and correlation ids derived from the request envelope."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_extract,
    sha2,
    unix_micros,
)

from thumbtrace.functions.text import null_if_empty

_BEARER_TOKEN = r"(?is)\Abearer \p{IsWhite_Space}*+(.*\P{IsWhite_Space})"


def quota_keys() -> dict[str, Column]:
    """Return the request's rate limit key for each quota tier, or null where the tier does not apply.

    The bearer token is hashed to keep it out of shuffle files, checkpoints and reports.
    """
    token = null_if_empty(regexp_extract("auth_header", _BEARER_TOKEN, 1))
    return {
        "ip": concat(lit("ip:"), coalesce("client_ip", lit("unknown"))),
        "token": concat(lit("token:"), sha2(token, 256)),
        "user": concat(lit("user:"), null_if_empty("user_id")),
    }


def correlation_id() -> Column:
    """Return the client's correlation id, or derive one from the request so that it is stable across task retries."""
    request_key = concat_ws("@", "submission_id", unix_micros("received_at"))
    return coalesce(
        null_if_empty("correlation_id"), concat(lit("auto-"), md5(request_key))
    )
