"""Validation rules that a payload must pass before it is stored."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, length, lit, size

from thumbtrace.functions.text import is_blank, matching_labels
from thumbtrace.functions.times import has_zero_offset, is_iso_time
from thumbtrace.schemas import COMMENT_FIELDS, SCORE_FIELDS

# Payload format constraints. Lengths are measured in code points.
SCHEMA_VERSIONS = ["v1"]
LOWEST_SCORE, HIGHEST_SCORE = 1, 5
MAX_COMMENT_LENGTH = 2000
MAX_NAME_LENGTH = 255

# Identifier and name fields, in the order their errors are reported.
NAME_FIELDS = (
    "tracking_id",
    "trace_id",
    "site_id",
    "user_id",
    "pims_id",
    "pims",
    "source_app",
    "service_name",
    "consumer_id",
    "request_id",
)


def score_in_range(column_name: str) -> Column:
    """Check whether a score is in the allowed range. Evaluates to null for a missing score and false for NaN."""
    return expr(f"{column_name} BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}")


def _validation_rules() -> dict[str, Column]:
    """Map each error message to the condition that triggers it. Clients depend on the wording and order."""
    sent_at = col("timestamp")
    has_timezone = is_iso_time(sent_at, zone_required=True)
    version = coalesce("schema_version", lit(""))
    score_range = f"{LOWEST_SCORE} and {HIGHEST_SCORE}"
    return {
        f"schema_version must be one of {SCHEMA_VERSIONS}": ~version.isin(
            SCHEMA_VERSIONS
        ),
        **{
            f"{name} is required": is_blank(col(name))
            for name in ("tracking_id", "pims")
        },
        "timestamp must include timezone (ISO-8601 UTC)": ~has_timezone,
        "timestamp must be UTC (ISO-8601 with Z)": ~has_zero_offset(sent_at)
        & has_timezone,
        **{
            f"{name} exceeds max length {MAX_NAME_LENGTH}": length(name)
            > MAX_NAME_LENGTH
            for name in NAME_FIELDS
        },
        **{
            f"{name} must be between {score_range}": ~score_in_range(name)
            for name in SCORE_FIELDS
        },
        **{
            f"{name} exceeds max length": length(name) > MAX_COMMENT_LENGTH
            for name in COMMENT_FIELDS
        },
    }


@cache
def validation_errors() -> Column:
    """Return an array of error messages for the row's payload columns, empty if the payload is valid."""
    return matching_labels(_validation_rules())


def validate(submissions: DataFrame) -> DataFrame:
    """Add the `validation_errors` and `is_valid` columns."""
    validated = submissions.withColumn("validation_errors", validation_errors())
    return validated.withColumn("is_valid", expr("size(validation_errors) = 0"))


def filter_valid(submissions: DataFrame) -> DataFrame:
    """Return the submissions that pass all validation rules."""
    return submissions.filter(size(validation_errors()) == 0)
