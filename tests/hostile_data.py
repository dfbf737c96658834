"""Small adversarial tables with duplicate keys, tied or boundary timestamps, and edge-case values.

All data is synthetic, including the bearer tokens and the malformed request bodies and log lines.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests import brute_force
from tests.support import NOW, START, payload, write_file
from thumbtrace import schemas

_EDGE_CASE_TRACKING_IDS = ["", " TRACK-7 ", "\u00e9", "\U0001f642", "\uffee"]
_TRACKING_IDS = [
    *(f"track-{number}" for number in range(150)),
    *["track-0"] * 60,
    *_EDGE_CASE_TRACKING_IDS,
]
_EDGE_CASE_TRACE_IDS = [*[None] * 30, "", "trace-5\n", "trace-6\r"]
_TRACE_IDS = [
    *(f"trace-{number}" for number in range(200)),
    *["trace-0"] * 30,
    *_EDGE_CASE_TRACE_IDS,
]
_USERS = [
    "user-kiosk",
    "user-kiosk",
    "user-kiosk",
    "user-a",
    "user-b",
    "User-A",
    " ",
    "",
    None,
]
_SYSTEMS = ["sys-a", "sys-a", "sys-a", "SYS-A", "sys-\u00f6"]
_COMMENTS = [
    None,
    "",
    "fine",
    'a "quote" \\ / \n\t\x00\x1f\x7f',
    "\u00e9\u4e2d\U0001f642\u2028",
    "\U0001f642" * 2000,
]
_AUTH_HEADERS = [
    *["Bearer made-up-1"] * 6,
    "bEARER \u00a0made-up-1\t",
    "Bearer made-up-2\x1f",
    "Bearer  ",
    "Basic x",
    None,
]
_VALID_TIMESTAMPS = [
    "2026-03-31T00:00:00Z",
    "2026-03-31 00:00:00.000-00:00",
    "2026-03-08T02:30:00.12+00:00",
    "1969-12-31T23:59:59.5Z",
]
_INVALID_TIMESTAMPS = [
    "2026-03-31T00:00:00",
    "2026-03-31T00:00:00+18:00",
    "2026-03-31T00:00:00-18:01",
    "2026-02-30T00:00:00Z",
    "2026",
    " 2026-03-31T00:00:00Z",
    "2026-03-31T23:59:60Z",
    "2026-03-31T00:00:00Z\n",
]
_INVALID_OVERRIDES = [
    {"schema_version": "V1"},
    {"pims": "\x1c\u3000"},
    {"site_id": "\U0001f642" * 256},
    {"feedback_score_1": float("nan")},
    {"feedback_score_2": 5.000001},
    {"feedback_comment_2": "x" * 2001},
    *({"timestamp": text} for text in _INVALID_TIMESTAMPS),
]
_COERCION_VALUES = {
    "feedback_boolean": ["YES", "off", 1, 0.0, 2, "maybe", " true", []],
    "feedback_score_1": ["4", "-3.50", 3, 1e0, "4.", "1e0", True, [4]],
    "timestamp": [
        0,
        1774915200,
        20_000_000_000,
        20_000_000_001,
        -1,
        1774915200.5,
        "1774915200",
        None,
    ],
    "user_id": [7, {"id": 7}, False],
    "Pims": ["sys-a", None],
}


class _DataGenerator(Random):
    def moment(self, days_back=(0,)):
        """Return a timestamp on a coarse grid, or one microsecond later, so ties and window boundaries are common."""
        minutes = self.choice([0, 0, 1, 2, 30, 60, 61, 120, 121, 181])
        return START + timedelta(
            days=-self.choice(days_back),
            minutes=minutes,
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def long_ago(self):
        return self.moment([0, 0, 0, 0, 5, 6, 7, 12, 29, 30, 45])

    def payload(self) -> dict:
        return dict.fromkeys(schemas.PAYLOAD_FIELDS) | payload(
            tracking_id=self.choice(_TRACKING_IDS),
            trace_id=self.choice([None, self.choice(_TRACE_IDS)]),
            user_id=self.choice(_USERS),
            pims=self.choice(_SYSTEMS),
            site_id=self.choice([None, "", "site-1", "s" * 255]),
            feedback_boolean=self.choice([True, False, None]),
            feedback_score_1=self.choice([None, 1.0, 5.0, self.uniform(1, 5)]),
            feedback_comment_1=self.choice(_COMMENTS),
            timestamp=self.choice(_VALID_TIMESTAMPS),
            source_app=self.choice([None, "", "app"]),
        )

    def submissions(self, count: int, shared_payloads: list[dict]) -> list[dict]:
        rows = []
        for submission_id in self.sample(range(-10, count), count):
            fields = (
                self.choice(shared_payloads) if self.random() < 0.25 else self.payload()
            )
            burst_time = START + timedelta(
                minutes=self.choice([0, 60]), seconds=self.randrange(160) / 2
            )
            envelope = {
                "submission_id": submission_id,
                "received_at": burst_time if self.random() < 0.8 else self.moment(),
                "client_ip": self.choice([*["192.0.2.1"] * 18, None, "unknown", ""]),
                "auth_header": self.choice(_AUTH_HEADERS),
                "correlation_id": self.choice([None, "", "c-1"]),
            }
            rows.append(
                envelope
                | fields
                | (self.choice(_INVALID_OVERRIDES) if self.random() < 0.1 else {})
            )
        return rows

    def delivered(self, submission: dict) -> dict:
        """Assign a batch, shifting the first burst across the midnight batch boundary. Some rows are one batch late."""
        received_at = submission["received_at"] - timedelta(seconds=40)
        on_time_batch = (
            1 + (received_at >= START) + (received_at >= START + timedelta(minutes=60))
        )
        return submission | {
            "received_at": received_at,
            "batch_no": min(on_time_batch + (self.random() < 0.15), 3),
        }

    def raw_request(self, submission: dict) -> dict:
        field_names = [
            name
            for name in schemas.PAYLOAD_FIELDS
            if submission[name] is not None or self.random() < 0.5
        ]
        fields = {name: submission[name] for name in field_names}
        if self.random() < 0.1:
            name = self.choice(list(_COERCION_VALUES))
            fields[name] = self.choice(_COERCION_VALUES[name])
        body = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        malformed = [
            None,
            "",
            body[:-1],
            body + " x",
            body + body,
            body + "]",
            f"[{body}]",
            body[:-1] + ', "pims": "x"}',
        ]
        return submission | {
            "body": self.choice(malformed) if self.random() < 0.04 else f" {body}\n"
        }

    def feedback(self, fields: dict) -> dict:
        row = (
            fields
            | brute_force.identity(fields)
            | {"timestamp": brute_force.parse_timestamp(fields["timestamp"])}
        )
        matched_modes = [
            ("trace_id_match", 1),
            ("tracking_id_exact_match", 1),
            ("tracking_id_recent_match", 2),
        ]
        mode, count = self.choice([*[("no_match", 0)] * 5, *matched_modes])
        target = (
            None if mode == "no_match" else row["trace_id"] or self.choice(_TRACE_IDS)
        )
        row |= {
            "link_mode": mode,
            "link_target_trace_id": target,
            "link_match_count": count,
            "is_valid": True,
        }
        row |= {
            "link_reason": self.choice(["found", "found_reconciled"]),
            "ingested_at": self.long_ago(),
        }
        corruptions = [
            {"feedback_comment_2": "edited"},
            {"feedback_score_2": self.choice([float("nan"), 0.0, -0.0, 9.0])},
            {"feedback_id": "fb_" + row["payload_hash"][1:17]},
            {"link_mode": "guessed"},
            {"link_match_count": 7},
            {"link_target_trace_id": "trace-unknown"},
        ]
        return row | (self.choice(corruptions) if self.random() < 0.15 else {})

    def tracking_map(self, **entries) -> dict | None:
        key = self.choice(["tracking_id", "tracking_id", "Tracking_Id"])
        return self.choice(
            [None, entries, *[entries | {key: self.choice([None, *_TRACKING_IDS])}] * 4]
        )

    def trace(self) -> dict:
        batch_no = self.choice([2, 9, 10])
        return {
            "trace_id": self.choice(_TRACE_IDS),
            "tracking_id": self.choice([None, None, self.choice(_TRACKING_IDS)]),
            "tags": self.tracking_map(
                model=self.choice(["m1", "m2", None]),
                prompt_version=self.choice(["p1", ""]),
            ),
            "trace_metadata": self.tracking_map(),
            "request_time": self.choice(
                [None, self.long_ago(), self.moment(), self.moment()]
            ),
            "trace_state": self.choice(["OK", "ERROR", None]),
            "execution_duration_ms": self.choice([None, -5, 0, 900, 2**62]),
            "logged_at": self.moment() + timedelta(hours=3 * (batch_no - 2)),
            "batch_no": batch_no,
        }

    def index_row(self) -> dict:
        return {
            "trace_id": self.choice(_TRACE_IDS)
            or self.choice(["", f"trace-old-{self.randrange(40)}"]),
            "tracking_id": self.choice([None, *_TRACKING_IDS[60:]]),
            "request_time": self.choice(
                [None, self.long_ago(), self.long_ago(), self.long_ago()]
            ),
        }

    def archived(self) -> dict:
        raw_time = self.choice([None, *_VALID_TIMESTAMPS, *_INVALID_TIMESTAMPS])
        return {
            "trace_id": self.choice(_TRACE_IDS),
            "trace_metadata": self.tracking_map(),
            "request_time": raw_time,
        }

    def purge_request(self, purge_id: int) -> dict:
        tracking_id = self.choice(_TRACKING_IDS[:150])
        by_id = {
            "tracking_id": tracking_id,
            "retention_days": self.choice([None, None, 0, -1, 7]),
        }
        by_age = {
            "tracking_id": self.choice([None, ""]),
            "retention_days": self.choice([13, 30, 31, 2**31 - 1]),
        }
        filters = {
            "user_id": self.choice([None, "", self.choice(_USERS)]),
            "pims": self.choice([None, "", "SYS-A"]),
        }
        conditions = self.choice(
            [
                *[by_id | filters] * 6,
                *[by_age | filters] * 3,
                {"user_id": "user-b"},
                {"pims": ""},
            ]
        )
        return {
            "purge_id": purge_id,
            "requested_at": self.moment(),
            "dry_run": self.random() < 0.3,
        } | conditions

    def log_row(self) -> dict:
        def sample_metric():
            return self.choice(
                [
                    None,
                    "7",
                    7.5,
                    True,
                    0,
                    200,
                    429,
                    500,
                    60000,
                    60001,
                    self.randrange(1000),
                ]
            )

        events = [
            "request",
            "request",
            "accepted",
            "microbatch_start",
            "microbatch_failed",
            "microbatch_success",
            5,
        ]
        line = json.dumps(
            {
                "event": self.choice(events),
                "correlation_id": self.choice(
                    [None, "", 5, "c-default", "c-default", f"c-{self.randrange(30)}"]
                ),
                "path": self.choice(["/a", "/a", "", None, 1]),
                "batch_id": self.choice([None, "1", *range(20)]),
                **{
                    name: sample_metric()
                    for name in (
                        "status_code",
                        "latency_ms",
                        "elapsed_ms",
                        *schemas.LINKER_STAGES,
                    )
                },
            }
        )
        line = self.choice(
            [*[line] * 12, "", "plain text", line[:-1], line + " x", f"[{line}]"]
        )
        return {
            "logged_at": self.moment([0, 1]),
            "process_name": self.choice(["p-1", "p-2"]),
            "log_line": line,
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)


def write_adversarial_tables(output_dir: Path, seed: int) -> None:
    """Write all nine adversarial tables to `output_dir` as Parquet files."""
    gen = _DataGenerator(seed)
    shared_payloads = [gen.payload() for _ in range(120)]
    retries = [
        fields | {"request_id": f"rq-{i}"}
        for i, fields in enumerate(gen.choices(shared_payloads[:6], k=120))
    ]
    stored_payloads = (
        shared_payloads[:40] + retries + [gen.payload() for _ in range(400)]
    )
    feedback = list(
        {
            row["payload_hash"]: row for row in map(gen.feedback, stored_payloads)
        }.values()
    )
    feedback[-1]["ingested_at"] = NOW + timedelta(hours=1)
    null_id_trace = gen.trace() | {"trace_id": None, "batch_no": 5}
    archive_schema = schemas.schema(
        trace_id=schemas.STRING,
        trace_metadata=schemas.STRING_MAP,
        request_time=schemas.STRING,
    )
    tables = {
        "submissions": (
            gen.submissions(1400, shared_payloads),
            schemas.SUBMISSIONS_SCHEMA,
        ),
        "raw_requests": (
            [gen.raw_request(row) for row in gen.submissions(1400, shared_payloads)],
            schemas.RAW_REQUESTS_SCHEMA,
        ),
        "feedback": (feedback, schemas.FEEDBACK_SCHEMA),
        "traces": (
            [*gen.with_copies([gen.trace() for _ in range(250)]), null_id_trace],
            schemas.TRACES_SCHEMA,
        ),
        "trace_index": (
            gen.with_copies([gen.index_row() for _ in range(200)]),
            schemas.TRACE_INDEX_SCHEMA,
        ),
        "trace_archive": (
            gen.with_copies([gen.archived() for _ in range(80)]),
            archive_schema,
        ),
        "purge_requests": (
            [gen.purge_request(purge_id) for purge_id in range(80)],
            schemas.PURGE_REQUESTS_SCHEMA,
        ),
        "service_logs": (
            gen.with_copies([gen.log_row() for _ in range(600)]),
            schemas.SERVICE_LOGS_SCHEMA,
        ),
        "submission_deliveries": (
            map(gen.delivered, gen.submissions(2000, shared_payloads)),
            schemas.SUBMISSION_BATCHES_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_file(output_dir / f"{name}.parquet", rows, schema)
