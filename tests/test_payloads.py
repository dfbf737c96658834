"""Tests for payload parsing, validation and canonicalization. The invalid bodies are synthetic test data."""

import json
from random import Random

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    payload,
    collect_rows,
    make_submission,
)
from thumbtrace.operators.deduplication import with_feedback_ids
from thumbtrace.operators.parsing import parse_bodies
from thumbtrace.operators.validation import validate
from thumbtrace.schemas import PAYLOAD_FIELDS, RAW_REQUESTS_SCHEMA, SUBMISSIONS_SCHEMA


def make_body(**changes) -> str:
    return json.dumps(payload(**changes))


def with_member(member: str) -> str:
    return f"{make_body()[:-1]}, {member}}}"


def parse_column(spark, bodies, column: str) -> dict:
    requests_df = make_df(
        spark,
        ({"submission_id": i, "body": text} for i, text in enumerate(bodies)),
        RAW_REQUESTS_SCHEMA,
    )
    values = collect_by_key(parse_bodies(requests_df), "submission_id", column)
    return {text: values[i] for i, text in enumerate(bodies)}


def test_reports_first_parse_error(spark):
    expected = {
        make_body(): None,
        make_body(user_id=None): None,
        with_member(r'"user\u005fid": "u"'): None,
        make_body(feedback_comment_1="x: BIGINT"): None,
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "7",
                '"{}"',
                f"[{make_body()}]",
                make_body()[:-1],
                f"{make_body()} x",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                f"{make_body()}]",
                f"{make_body()},{make_body()}",
                f'{make_body()},"x"]',
                "[" * 5000,
            ],
            "malformed",
        ),
        **dict.fromkeys(
            map(
                with_member,
                ['"pims": "again"', '"feedback_score_1": NaN', "'a': 1", ""],
            ),
            "malformed",
        ),
        with_member('"site_id": {"a": 1, "a": 2}'): "malformed",
        make_body(Pims=None): "unknown_field",
        make_body(extra=1, pims=None): "unknown_field",
        "{}": "missing_field",
        make_body(pims=None, user_id=7): "missing_field",
        make_body(user_id=7): "wrong_type",
        make_body(pims={"pims": "nested"}): "wrong_type",
        make_body(site_id=["text"]): "wrong_type",
        make_body(feedback_score_1={"feedback_score_1": "4"}): "wrong_type",
        make_body(feedback_score_1=True): "wrong_type",
        make_body(feedback_score_1="4 "): "wrong_type",
        make_body(feedback_boolean="1.0"): "wrong_type",
        make_body(feedback_boolean=2): "wrong_type",
        make_body(timestamp=1774915200.0): "wrong_type",
        make_body(timestamp="2026-02-30T00:00:00Z"): "wrong_type",
    }
    assert parse_column(spark, expected, "parse_error") == expected


def test_fuzzed_bodies_match_strict_reference_parser(spark):
    valid_body = make_body(
        user_id='a "b" \\ é', site_id=None, feedback_boolean=True, feedback_score_1=4.5
    )
    fragments = [
        *'{}[]",:\\ \n\t019.-+eu',
        "",
        "null",
        "true",
        '"pims": "x", ',
        ', "site_id": null',
        '"pims_id": "", ',
    ]
    rng, bodies = Random(7), []
    for _ in range(8000):
        text = valid_body
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 0, 1, 3]) :]
            )
        bodies.append(text)
    rows = [{"submission_id": i, "body": text} for i, text in enumerate(bodies)]

    result_df = parse_bodies(make_df(spark, rows, RAW_REQUESTS_SCHEMA)).select(
        "submission_id", "parse_error", *PAYLOAD_FIELDS
    )

    expected = [
        {"submission_id": i} | brute_force.parse(text) for i, text in enumerate(bodies)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_coerces_loosely_typed_values(spark):
    cases_by_field = {
        "feedback_boolean": [
            ("YES", True),
            ("off", False),
            (1, True),
            (0.0, False),
            (False, False),
        ],
        "feedback_score_1": [
            ("4", 4.0),
            ("-3.50", -3.5),
            (3, 3.0),
            (1e30, 1e30),
            (10**40, 1e40),
            (4.1, 4.1),
        ],
        "timestamp": [
            (0, "1970-01-01T00:00:00Z"),
            ("2026-03-31 01:02:03.4", "2026-03-31 01:02:03.4"),
        ],
    }
    for field, cases in cases_by_field.items():
        expected = {make_body(**{field: raw}): parsed for raw, parsed in cases}
        assert parse_column(spark, expected, field) == expected


def test_lists_all_validation_errors_in_order(spark):
    boundary_values = {
        "site_id": "\U0001f642" * 255,
        "feedback_comment_1": "x" * 2000,
        "feedback_score_1": 5.0,
    }
    invalid_values = {
        "site_id": "s" * 256,
        "feedback_comment_1": "x" * 2001,
        "feedback_score_1": float("nan"),
    }
    rows = [
        make_submission(1, **boundary_values, timestamp="2026-03-31 00:00:00-00:00"),
        make_submission(
            2,
            **invalid_values,
            schema_version="v2",
            pims="\u3000",
            timestamp="2026-03-31T00:00:00+01:00",
        ),
        make_submission(3, timestamp="2026-03-31T00:00:00"),
        make_submission(4, timestamp=None, tracking_id=None),
    ]
    assert collect_by_key(
        validate(make_df(spark, rows, SUBMISSIONS_SCHEMA)),
        "submission_id",
        "validation_errors",
    ) == {
        1: [],
        2: [
            "schema_version must be one of ['v1']",
            "pims is required",
            "timestamp must be UTC (ISO-8601 with Z)",
            "site_id exceeds max length 255",
            "feedback_score_1 must be between 1 and 5",
            "feedback_comment_1 exceeds max length",
        ],
        3: ["timestamp must include timezone (ISO-8601 UTC)"],
        4: [
            "tracking_id is required",
            "timestamp must include timezone (ISO-8601 UTC)",
        ],
    }


def test_canonical_payload_matches_reference_for_unicode_scores_and_timestamps(spark):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10400), 0x10FFFF]))
    escaping_cases = [
        r"\u00C9",
        "\\É",
        'a,"pims":',
        "ends,",
        '","timestamp":"x.000000',
        "$1 $0 \\",
        "\x7f",
    ]
    comments = [
        characters[start : start + 2000] for start in range(0, len(characters), 2000)
    ] + escaping_cases
    timestamps = [
        "0001-01-01T00:00:00Z",
        "1582-10-10 12:00:00.5Z",
        "9999-12-31T23:59:59.999999+00:00",
    ]
    rng = Random(1)
    overrides = [
        *(
            {"feedback_comment_1": text, "consumer_id": text[-255:]}
            for text in comments
        ),
        *({"timestamp": text} for text in timestamps),
        *(
            {"feedback_score_1": round(rng.uniform(1, 5), digits % 18)}
            for digits in range(2000)
        ),
    ]
    rows = [make_submission(i, **override) for i, override in enumerate(overrides)]

    actual = collect_by_key(
        with_feedback_ids(make_df(spark, rows, SUBMISSIONS_SCHEMA)),
        "submission_id",
        "canonical_payload",
    )

    assert actual == {
        row["submission_id"]: brute_force.canonical_text(row) for row in rows
    }
