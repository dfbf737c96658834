"""Typed parsers for JSON values. Each returns null for invalid input.

The lenient parsers take the value as `text`; `is_quoted` indicates whether it was sent as a JSON string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, schema_of_variant, translate, when

from thumbtrace.functions.times import is_iso_time, format_utc

# Strings that clients send in place of a JSON boolean (case-insensitive).
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# Larger values are more likely to be milliseconds than seconds.
MAX_EPOCH_SECONDS = 20_000_000_000


def json_string(variant: Column) -> Column:
    """Extract a JSON string. Numbers and objects are not coerced to strings."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_integer(variant: Column) -> Column:
    """Extract a JSON number written without a fraction or exponent."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def lenient_number(text: Column, is_quoted: Column) -> Column:
    """Parse a number, or a numeric string with an optional minus sign and fraction."""
    return when(
        ~is_quoted | text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double")
    )


def lenient_boolean(text: Column, is_quoted: Column) -> Column:
    """Parse a boolean, the number 0 or 1, or a string in `TRUE_WORDS` or `FALSE_WORDS`."""

    def matches_any(words: tuple[str, ...]) -> Column:
        return text.rlike(rf"(?i)\A({'|'.join(words)})\z")

    number = when(~is_quoted, text.try_cast("double"))
    return (
        when(matches_any(TRUE_WORDS), True)
        .when(matches_any(FALSE_WORDS), False)
        .when(number.isin(0, 1), number == 1)
    )


def lenient_time_text(text: Column, is_integer: Column) -> Column:
    """Return an ISO timestamp string unchanged, or format integer epoch seconds as `YYYY-MM-DDThh:mm:ssZ`."""
    seconds = text.try_cast("bigint")
    formatted = concat(translate(format_utc(seconds), " ", "T"), lit("Z"))
    return when(is_iso_time(text), text).when(
        is_integer & seconds.between(0, MAX_EPOCH_SECONDS), formatted
    )
