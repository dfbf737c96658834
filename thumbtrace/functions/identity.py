"""Canonical JSON serialization, payload hashing and feedback id generation.

Stored rows are looked up by the payload hash, so the serialization must stay byte-for-byte stable. It has all payload
fields sorted by key, a space after each comma and colon, and a lowercase escape for every character outside U+0020 to
U+007E.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unix_micros,
    when,
)

from thumbtrace.functions.text import ascii_lower
from thumbtrace.functions.times import SECOND
from thumbtrace.schemas import PAYLOAD_FIELDS

# A feedback id is this prefix followed by this many leading hex digits of the payload hash.
FEEDBACK_ID_PREFIX = "fb_"
FEEDBACK_ID_DIGITS = 16

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
    "timeZone": "UTC",
}


def client_time() -> Column:
    """Cast `timestamp` to a timestamp. Expects a stored row or a valid submission, whose string has a time zone."""
    return col("timestamp").try_cast("timestamp")


@cache
def sorted_json() -> Column:
    """Serialize the payload columns to JSON that is canonical except for its escape sequences."""
    field_names = sorted(PAYLOAD_FIELDS)
    payload = struct(
        *(
            client_time().alias(name) if name == "timestamp" else name
            for name in field_names
        )
    )

    def to_compact_json(fraction_format: str) -> Column:
        return to_json(
            payload,
            _JSON_OPTIONS
            | {"timestampFormat": f"yyyy-MM-dd HH:mm:ss{fraction_format}xxx"},
        )

    text = when(
        unix_micros(client_time()) % SECOND == 0, to_compact_json("")
    ).otherwise(to_compact_json(".SSSSSS"))
    after_first_colon = len(f'{{"{field_names[0]}":') + 1
    # Quotes within a value are escaped, so the pattern matches only keys.
    return overlay(
        regexp_replace(text, r',("\w++":)', ", $1 "), lit(" "), after_first_colon, 0
    )


def with_canonical_escapes(text: Column) -> Column:
    """Lowercase the Unicode escapes in JSON text and escape U+007F. Most inputs need neither change."""

    def normalize_escape(token: Column) -> Column:
        return (
            when(token.startswith("\\u"), ascii_lower(token))
            .when(token == "\x7f", "\\u007f")
            .otherwise(token)
        )

    tokens = regexp_extract_all(text, lit(r"(?:\\u....)++|\\.|\x7f|[^\\\x7f]+"), 0)
    needs_normalization = text.contains("\\u") | text.contains("\x7f")
    return when(
        needs_normalization, array_join(transform(tokens, normalize_escape), "")
    ).otherwise(text)


def payload_hash(canonical_text: Column | str) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return sha2(canonical_text, 256)


def feedback_id(digest: Column | str) -> Column:
    """Build the short id returned to clients. Deduplication uses the full hash."""
    return concat(lit(FEEDBACK_ID_PREFIX), substring(digest, 1, FEEDBACK_ID_DIGITS))
