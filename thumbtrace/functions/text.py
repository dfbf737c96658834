"""String predicates and conversions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    translate,
    when,
)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return isnotnull(text) & (octet_length(text) > 0)


def is_blank(text: Column) -> Column:
    """Check whether the text is null or contains only Unicode whitespace and the separators U+001C to U+001F."""
    return isnull(text) | text.rlike(r"\A[\p{IsWhite_Space}\x1c-\x1f]*+\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches_at_start(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches at the start. `$` and `.` treat only a line feed as a line terminator."""
    return text.rlike(rf"(?d)\A(?:{pattern})")


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    # Unlike `array_compact`, `array_remove` lets Spark use codegen for the conditions.
    return array_remove(
        array(*(when(cond, label).otherwise("") for label, cond in conditions.items())),
        "",
    )


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    return coalesce(*(when(cond, label) for label, cond in conditions.items()))
