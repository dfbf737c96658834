"""Row-by-row reference implementation of the ingestion and linking rules, using plain lists and dictionaries."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from thumbtrace.schemas import FEEDBACK_SCHEMA, LINK_FIELDS, PAYLOAD_FIELDS
from thumbtrace.settings import BacklogLimits, IdValidationPolicies, RateLimits

_ISO_TIME = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)
_NAMES = "tracking_id trace_id site_id user_id pims_id pims source_app service_name consumer_id request_id".split()
_BOOLEAN_STRINGS = dict.fromkeys("true t yes y on 1".split(), True) | dict.fromkeys(
    "false f no n off 0".split(), False
)
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def nulls_first_key(*values) -> tuple:
    return tuple((value is not None, value) for value in values)


def parse_timestamp(text: str) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text) if _ISO_TIME.fullmatch(text) else None
    except ValueError:
        return None
    return (
        parsed
        if parsed and abs(parsed.utcoffset() or timedelta()) <= timedelta(hours=18)
        else None
    )


def _parse_field(name: str, value):
    is_number = type(value) in (int, float)
    if name.startswith("feedback_score"):
        is_numeric_string = isinstance(value, str) and re.fullmatch(
            r"-?[0-9]+(\.[0-9]+)?", value
        )
        return float(value) if is_number or is_numeric_string else None
    if name == "feedback_boolean":
        return (
            _BOOLEAN_STRINGS.get(value.lower())
            if isinstance(value, str)
            else bool(value) if value in (0, 1) else None
        )
    if name == "timestamp" and type(value) is int and 0 <= value <= 20_000_000_000:
        return f"{datetime.fromtimestamp(value, timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    return (
        value
        if isinstance(value, str) and (name != "timestamp" or parse_timestamp(value))
        else None
    )


def parse_json_object(body: str | None) -> dict | None:
    """Parse the body as a JSON object, returning None if it is malformed."""

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        parsed = json.loads(
            body or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse(body: str | None) -> dict:
    """Parse a request body into `parse_error` and the payload fields."""
    if (raw := parse_json_object(body)) is None:
        return {"parse_error": "malformed", **dict.fromkeys(PAYLOAD_FIELDS)}
    fields = {name: _parse_field(name, raw.get(name)) for name in PAYLOAD_FIELDS}
    error_flags = {
        "unknown_field": raw.keys() - PAYLOAD_FIELDS.keys(),
        "missing_field": any(
            raw.get(name) is None
            for name in ("schema_version", "tracking_id", "pims", "timestamp")
        ),
        "wrong_type": any(
            fields[name] is None and raw.get(name) is not None
            for name in PAYLOAD_FIELDS
        ),
    }
    error = next((code for code, failed in error_flags.items() if failed), None)
    return {
        "parse_error": error,
        **(dict.fromkeys(PAYLOAD_FIELDS) if error else fields),
    }


def get_validation_errors(row: dict) -> list[str]:
    sent_at = parse_timestamp(row["timestamp"])
    offset = sent_at.utcoffset() if sent_at else None
    checks = {
        "schema_version must be one of ['v1']": row["schema_version"] == "v1",
        **{
            f"{name} is required": row[name].split() for name in ("tracking_id", "pims")
        },
        "timestamp must include timezone (ISO-8601 UTC)": offset is not None,
        "timestamp must be UTC (ISO-8601 with Z)": not offset,
        **{
            f"{name} exceeds max length 255": len(row[name] or "") <= 255
            for name in _NAMES
        },
        **{
            f"{name} must be between 1 and 5": row[name] is None or 1 <= row[name] <= 5
            for name in _fields_containing("score")
        },
        **{
            f"{name} exceeds max length": len(row[name] or "") <= 2000
            for name in _fields_containing("comment")
        },
    }
    return [message for message, passed in checks.items() if not passed]


def _fields_containing(substring: str) -> list[str]:
    return [name for name in PAYLOAD_FIELDS if substring in name]


def canonical_text(row: dict) -> str:
    sent_at = (
        parse_timestamp(row["timestamp"])
        if isinstance(row["timestamp"], str)
        else row["timestamp"]
    )
    fields = {name: row.get(name) for name in sorted(PAYLOAD_FIELDS)}
    return json.dumps(
        fields | {"timestamp": sent_at.astimezone(timezone.utc).isoformat(" ")}
    )


def identity(row: dict) -> dict:
    digest = hashlib.sha256(canonical_text(row).encode()).hexdigest()
    return {"payload_hash": digest, "feedback_id": "fb_" + digest[:16]}


def quota_keys(request: dict) -> dict:
    scheme, _, credentials = (request["auth_header"] or "").partition(" ")
    token = credentials.strip(_WHITE_SPACE) if scheme.lower() == "bearer" else ""
    return {
        "ip": "ip:"
        + ("unknown" if request["client_ip"] is None else request["client_ip"]),
        "token": (
            "token:" + hashlib.sha256(token.encode()).hexdigest() if token else None
        ),
        "user": "user:" + request["user_id"] if request["user_id"] else None,
    }


def in_arrival_order(requests: list[dict]) -> list[dict]:
    return sorted(
        requests, key=lambda request: (request["received_at"], request["submission_id"])
    )


def check_rate_limit(
    admissions: list[datetime], now: datetime, limit: int, window_seconds: int
) -> int:
    """Append `now` to `admissions` and return 0 if the request is allowed; otherwise return the retry-after seconds."""
    window = timedelta(seconds=window_seconds)
    in_window = [
        admitted_at for admitted_at in admissions if admitted_at >= now - window
    ]
    if len(in_window) < limit:
        admissions.append(now)
        return 0
    return (min(in_window) + window - now) // timedelta(seconds=1) + 1


def find_latest_conflict(
    request: dict, table: list[dict], window_seconds: int
) -> datetime | None:
    conflict_times = [
        row["ingested_at"]
        for row in table
        if row["tracking_id"] == request["tracking_id"]
        and row["pims"] == request["pims"]
        and request["user_id"] in (None, "", row["user_id"])
        and 0
        <= (request["received_at"] - row["ingested_at"]).total_seconds()
        <= window_seconds
    ]
    return max(conflict_times, default=None)


def _link(*values) -> dict:
    return dict(zip(LINK_FIELDS, values))


def _tracking_link(candidates: list[dict], reason: str) -> dict:
    latest = max(
        candidates,
        key=lambda row: nulls_first_key(row["request_time"], row["trace_id"]),
    )
    mode = "tracking_id_recent_match" if candidates[1:] else "tracking_id_exact_match"
    return _link(mode, latest["trace_id"], len(candidates), reason)


class ReferenceService:
    """Reference ingestion service that processes requests sequentially and appends new feedback to `table`."""

    def __init__(
        self,
        table: list[dict],
        traces: list[dict] | None,
        quotas: RateLimits | None = RateLimits(),
        policies: IdValidationPolicies = IdValidationPolicies(),
    ) -> None:
        self.table = [dict(row) for row in table]
        self._traces = traces
        self._quotas = quotas
        self._policies = policies
        self._clock: datetime | None = None
        self._admissions: dict[str, list[datetime]] = {}
        self._with_trace_id = defaultdict(list)
        self._with_tag = defaultdict(list)
        for row in traces or ():
            self._with_trace_id[row["trace_id"]].append(row)
            self._with_tag[(row["tags"] or {}).get("tracking_id")].append(row)

    def answer_all(self, requests: list[dict]) -> list[dict]:
        defaults = dict.fromkeys(
            (
                "error",
                "retry_after",
                "feedback_id",
                "link_mode",
                "was_duplicate",
                "ingested_at",
            )
        )
        responses = []
        for request in in_arrival_order(requests):
            request = request | parse(request["body"]) if "body" in request else request
            warnings, self._clock = [], max(
                request["received_at"], self._clock or request["received_at"]
            )
            outcome = next(self._rejections(request, warnings), None) or self._accept(
                request
            )
            responses.append(
                request
                | {"judged_at": self._clock, "warnings": warnings}
                | defaults
                | outcome
            )
        return responses

    def _rejections(self, request: dict, warnings: list[str]):
        """Yield rejections lazily, so later checks do not run if the caller stops at the first one."""
        if request.get("parse_error"):
            yield {
                "status_code": 422,
                "error": "parse_failed",
                "details": [request["parse_error"]],
            }
        yield from self._over_quota(request, "ip")
        yield from self._over_quota(request, "token")
        if messages := get_validation_errors(request):
            yield {
                "status_code": 400,
                "error": "validation_failed",
                "details": messages,
            }
        policies = self._policies
        age_check_enabled = (
            policies.trace_mode != "off" and policies.trace_max_age_seconds
        )
        if age_check_enabled and request["trace_id"] and self._traces is None:
            yield {
                "status_code": 500,
                "error": "policy_check_failed",
                "details": ["trace_table_unconfigured"],
            }
        all_issues = self._issues(request)
        for subject, mode in (
            ("trace_id", policies.trace_mode),
            ("tracking_id", policies.tracking_mode),
        ):
            issues = [issue for issue in all_issues if issue.startswith(subject)]
            warnings += issues if mode == "warn" else []
            if issues and mode == "strict":
                yield {
                    "status_code": 400,
                    "error": f"{subject}_policy_failed",
                    "details": issues,
                }
        yield from self._over_quota(request, "user")

    def _over_quota(self, request: dict, tier: str):
        key = quota_keys(request)[tier]
        quotas = self._quotas
        if key and quotas:
            admissions = self._admissions.setdefault(key, [])
            if retry_after := check_rate_limit(
                admissions, self._clock, quotas.limits[tier], quotas.window_seconds
            ):
                details = [f"{tier} limit exceeded"]
                yield {
                    "status_code": 429,
                    "error": "rate_limited",
                    "details": details,
                    "retry_after": retry_after,
                }

    def _issues(self, request: dict) -> list[str]:
        policies = self._policies
        trace_id = request["trace_id"]
        max_age = trace_id and policies.trace_max_age_seconds
        window = policies.uniqueness_seconds
        rows = self._with_trace_id[trace_id] if max_age else []
        ages = [
            (request["received_at"] - row["request_time"]).total_seconds()
            for row in rows
            if row["request_time"]
        ]
        issue_flags = {
            "trace_id_format_invalid": trace_id
            and not re.match(policies.trace_pattern or "", trace_id),
            "trace_id_not_found": max_age and not ages,
            "trace_id_too_old": ages and min(ages) > max_age,
            "tracking_id_format_invalid": not re.match(
                policies.tracking_pattern or "", request["tracking_id"]
            ),
            "tracking_id_recent_duplicate": window
            and find_latest_conflict(request, self.table, window),
        }
        return [issue for issue, failed in issue_flags.items() if failed]

    def _link(self, request: dict) -> dict:
        if self._traces is None:
            return _link("no_match", None, 0, "trace_table_unconfigured")
        if request["trace_id"] and self._with_trace_id[request["trace_id"]]:
            return _link("trace_id_match", request["trace_id"], 1, "trace_id_verified")
        candidates = self._with_tag[request["tracking_id"]]
        link = _tracking_link(candidates, "tracking_id_match") if candidates else {}
        return (
            link
            if link.get("link_target_trace_id")
            else _link("no_match", None, 0, "no_match")
        )

    def _accept(self, request: dict) -> dict:
        ids, link = identity(request), self._link(request)
        stored_at = next(
            (
                row["ingested_at"]
                for row in self.table
                if row["payload_hash"] == ids["payload_hash"]
            ),
            None,
        )
        if not stored_at:
            timestamps = {
                "timestamp": parse_timestamp(request["timestamp"]),
                "ingested_at": request["received_at"],
            }
            row = request | ids | link | timestamps | {"is_valid": True}
            self.table.append({name: row.get(name) for name in FEEDBACK_SCHEMA.names})
        write_result = {
            "was_duplicate": bool(stored_at),
            "ingested_at": stored_at or request["received_at"],
        }
        return {"status_code": 200, "details": []} | write_result | ids | link


def find_first_matching_purge(
    row: dict, ingested_at: datetime, queue: list[dict], now: datetime
) -> int | None:
    """Return the ID of the earliest queued purge request that deletes `row`, or None."""
    for request in sorted(
        queue, key=lambda request: (request["requested_at"], request["purge_id"])
    ):
        conditions = [
            row.get(name) == request[name]
            for name in ("tracking_id", "user_id", "pims")
            if request[name]
        ]
        if request["retention_days"] is not None:
            conditions.append(
                (now - ingested_at) / timedelta(days=1) > request["retention_days"]
            )
        if conditions and all(conditions) and not request["dry_run"]:
            return request["purge_id"]
    return None


def _deduplicate_traces(rows: list[dict]) -> dict[str, dict]:
    sorted_rows = sorted(
        rows, key=lambda row: nulls_first_key(row["request_time"], row["tracking_id"])
    )
    return {row["trace_id"]: row for row in sorted_rows}


def normalize_traces(traces: list[dict]) -> list[dict]:
    def extract_tracking_id(row: dict) -> str | None:
        candidates = (
            source.get("tracking_id")
            for source in (row, row["tags"] or {}, row["trace_metadata"] or {})
        )
        return next((value for value in candidates if value is not None), None)

    return [
        {
            "trace_id": row["trace_id"],
            "tracking_id": extract_tracking_id(row),
            "request_time": row["request_time"],
        }
        for row in traces
        if row["trace_id"] is not None
    ]


def run_link_pass(
    table: list[dict], join_key: str, traces: list[dict], index: list[dict], bounds=None
) -> list[dict]:
    """Link unmatched rows whose join key is in `traces`, in place. `bounds` is `(backlog, now)` when reconciling."""
    unmatched = [
        row
        for row in table
        if row["link_mode"] == "no_match" and row[join_key] is not None
    ]
    suffix = "_reconciled" if bounds else ""
    if bounds:
        backlog, now = bounds
        recent = [
            row
            for row in unmatched
            if now - row["ingested_at"] <= timedelta(hours=backlog.lookback_hours)
        ]
        unmatched = sorted(
            recent, key=lambda row: (row["ingested_at"], row["feedback_id"])
        )[: backlog.max_rows]
    known_keys = {row[join_key] for row in traces}
    linked = [row for row in unmatched if row[join_key] in known_keys]
    for row in linked:
        if join_key == "trace_id":
            row |= _link(
                "trace_id_match", row[join_key], 1, "trace_id_verified" + suffix
            )
        else:
            row |= _tracking_link(
                [entry for entry in index if entry[join_key] == row[join_key]],
                "tracking_id_match" + suffix,
            )
    return linked


def reconcile_links(
    table: list[dict], index: list[dict], backlog: BacklogLimits, now: datetime
) -> list[list[dict]]:
    """Reconcile by `trace_id`, then by `tracking_id`, and return the rows linked by each pass."""
    return [
        run_link_pass(table, join_key, index, index, (backlog, now))
        for join_key in ("trace_id", "tracking_id")
    ]


def run_linker(
    table: list[dict],
    index: list[dict],
    traces: list[dict],
    backlog: BacklogLimits,
    now: datetime,
) -> list[dict]:
    """Link `table` in place. Return each batch's input, updated index, linked rows per pass and unmatched count."""
    index_by_id = _deduplicate_traces(index)
    batches = []
    for batch_no in sorted({row["batch_no"] for row in traces}):
        batch_rows = normalize_traces(
            [row for row in traces if row["batch_no"] == batch_no]
        )
        batch_by_id = _deduplicate_traces(batch_rows)
        index_by_id |= batch_by_id
        index = list(index_by_id.values())
        passes = [
            run_link_pass(table, join_key, list(batch_by_id.values()), index)
            for join_key in ("trace_id", "tracking_id")
        ]
        passes += reconcile_links(table, index, backlog, now)
        n_unmatched = sum(row["link_mode"] == "no_match" for row in table)
        batches.append(
            {
                "batch_no": batch_no,
                "input": batch_rows,
                "index": index,
                "passes": passes,
                "unmatched": n_unmatched,
            }
        )
    return batches
