"""Parse JSON text into typed columns. Invalid input is reported in the output and never raises an exception."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    map_keys,
    md5,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from thumbtrace.functions.json_values import (
    lenient_boolean,
    lenient_number,
    lenient_time_text,
)
from thumbtrace.functions.text import first_matching_label
from thumbtrace.schemas import (
    BOOLEAN,
    DOUBLE,
    PAYLOAD_FIELDS,
    REQUIRED_FIELDS,
    SCORE_FIELDS,
    STRING,
)

_PAYLOAD_STRING_SCHEMA = (
    f"struct<{', '.join(f'{name}: string' for name in PAYLOAD_FIELDS)}>"
)

# Regex for the common JSON representation of each type.
_JSON_VALUE_PATTERNS = {
    STRING: r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
    BOOLEAN: "true|false",
    DOUBLE: r"[0-9](?:\.[0-9]{1,16})?",
}


def with_json(df: DataFrame, text_column: str) -> DataFrame:
    """Add a `json` variant column, which is null unless the text is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own digest as a sentinel. The digest is parsed as the second element only if there is no trailing content.
    """
    wrapped = concat(lit("["), text_column, lit(',"'), "_digest", lit('"]'))
    is_single_value = variant_get("json", "$[1]", "string") == col("_digest")
    return (
        df.withColumn("_digest", md5(text_column))
        .withColumn("json", try_parse_json(wrapped))
        .withColumn(
            "json", when(is_single_value, variant_get("json", "$[0]", "variant"))
        )
        .drop("_digest")
    )


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add `parse_error` and the payload columns, which are all null if parsing fails. Supports streaming.

    Parsing is strict on keys and lenient on values. The first applicable error is reported, in this order: `malformed`,
    `unknown_field`, `missing_field`, `wrong_type`.
    """
    # Fast path: most bodies match the strict pattern, so they use `from_json` and need no `keys` or `types` checks.
    is_plain = col("is_plain")
    parsed_columns = {
        "sent": when(is_plain, from_json("body", _PAYLOAD_STRING_SCHEMA)).otherwise(
            _json_as(_PAYLOAD_STRING_SCHEMA)
        ),
        "keys": when(is_plain, array()).otherwise(
            map_keys(_json_as("map<string, variant>"))
        ),
        "types": when(is_plain, "").otherwise(schema_of_variant("json")),
    }
    flagged = requests.withColumn("is_plain", col("body").rlike(_strict_body_pattern()))
    return (
        with_json(
            flagged.withColumn("unusual_body", when(~is_plain, col("body"))),
            "unusual_body",
        )
        .withColumns(parsed_columns)
        .select("*", "sent.*")
        .withColumns(_lenient_fields())
        .withColumn("parse_error", _parse_error())
        .selectExpr(
            *requests.columns,
            "parse_error",
            *(
                f"if(parse_error IS NULL, {name}, NULL) AS {name}"
                for name in PAYLOAD_FIELDS
            ),
        )
    )


def _strict_body_pattern() -> str:
    """Build a regex that matches only well-formed objects of known, correctly typed fields with no duplicates."""

    def field_pattern(index: int, name: str) -> str:
        # Reject duplicate keys: the empty group's negative lookahead fails once the group has already matched.
        only_once = rf"(?<seen{index}>(?!\k<seen{index}>))"
        return f'{name}"{only_once}: ?(?:null|{_JSON_VALUE_PATTERNS[PAYLOAD_FIELDS[name]]})'

    field_patterns = "|".join(
        field_pattern(index, name) for index, name in enumerate(PAYLOAD_FIELDS)
    )
    return rf'\A\{{(?:[ \n]*+"(?:{field_patterns})(?:,|[ \n]*+\}}\z))++(?<=\}})\z'


def _json_as(data_type: str) -> Column:
    return try_variant_get("json", "$", data_type)


@cache
def _lenient_fields() -> dict[str, Column]:
    """Return coercions for the fields that also accept non-string values. `types` looks like `OBJECT<pims: STRING>`."""

    def get_value_and_type_check(name: str, json_type: str) -> tuple[Column, Column]:
        return col(f"sent.{name}"), col("types").contains(f"{name}: {json_type}")

    return {
        "feedback_boolean": lenient_boolean(
            *get_value_and_type_check("feedback_boolean", "STRING")
        ),
        **{
            name: lenient_number(*get_value_and_type_check(name, "STRING"))
            for name in SCORE_FIELDS
        },
        "timestamp": lenient_time_text(
            *get_value_and_type_check("timestamp", "BIGINT")
        ),
    }


@cache
def _parse_error() -> Column:
    lenient_names = list(_lenient_fields())
    has_failed_coercion = expr(
        " OR ".join(
            f"({name} IS NULL AND sent.{name} IS NOT NULL)" for name in lenient_names
        )
    )
    has_non_string_value = col("types").rlike(
        f": (?!STRING|VOID)(?<!({'|'.join(lenient_names)}): )"
    )
    return first_matching_label(
        {
            "malformed": isnull("keys"),
            "unknown_field": size(array_except("keys", lit(list(PAYLOAD_FIELDS)))) > 0,
            "missing_field": expr(
                " OR ".join(f"sent.{name} IS NULL" for name in REQUIRED_FIELDS)
            ),
            "wrong_type": has_failed_coercion | has_non_string_value,
        }
    )
