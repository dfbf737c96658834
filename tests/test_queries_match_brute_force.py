"""Compare queries that cannot be expressed in SQL with a row-by-row reference implementation."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import ReferenceService
from tests.support import NOW, assert_same_rows, parametrize_queries, read_rows
from thumbtrace.queries import (
    audits,
    housekeeping,
    ingestion,
    linking,
    requests,
    streams,
)
from thumbtrace.schemas import LINK_FIELDS
from thumbtrace.settings import BacklogLimits, IdValidationPolicies

ALL_CHECKS = IdValidationPolicies(
    "warn", r"^trace-[0-9]+$", 3600, "warn", r"track-[0-9]+", 3600
)
ALL_STRICT = replace(ALL_CHECKS, trace_mode="strict", tracking_mode="strict")


class LazyTables(dict):
    """Map table names to their rows, loading each table from the data directory on first access."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __missing__(self, name: str) -> list[dict]:
        return self.setdefault(name, read_rows(self.folder, name))

    def valid_submissions(self) -> list[dict]:
        valid_rows = [
            row | brute_force.identity(row)
            for row in self["submissions"]
            if not brute_force.get_validation_errors(row)
        ]
        return brute_force.in_arrival_order(valid_rows)

    def copies_by_hash(self) -> dict[str, list[dict]]:
        submissions_by_hash = defaultdict(list)
        for row in self.valid_submissions():
            submissions_by_hash[row["payload_hash"]].append(row)
        return submissions_by_hash

    def run_linker(self, feedback: list[dict]) -> list[dict]:
        return brute_force.run_linker(
            feedback,
            self["trace_index"],
            self["traces"],
            BacklogLimits(168, 100_000),
            NOW,
        )


@pytest.fixture
def tables(data_dir) -> LazyTables:
    return LazyTables(data_dir)


def assert_matches(result: list[dict], expected: list[dict]) -> None:
    """Assert that `result` matches `expected` on the result's columns, which were validated when it was built."""
    assert result
    assert_same_rows(
        result, [{name: row[name] for name in result[0]} for row in expected]
    )


@parametrize_queries(requests.parse_requests)
def test_parse_requests(result, tables):
    assert_matches(
        result, [row | brute_force.parse(row["body"]) for row in tables["raw_requests"]]
    )


@parametrize_queries(requests.payload_identity)
def test_payload_identity(result, tables):
    expected = [
        row | {"canonical_payload": brute_force.canonical_text(row)}
        for row in tables.valid_submissions()
    ]
    assert_matches(result, expected)


@parametrize_queries(requests.ingest_receipts)
def test_ingest_receipts(result, tables):
    ingested_at_by_hash = {
        row["payload_hash"]: row["ingested_at"] for row in tables["feedback"]
    }
    expected = [
        row
        | {
            "already_stored": payload_hash in ingested_at_by_hash,
            "first_submission_id": submissions[0]["submission_id"],
            "was_duplicate": payload_hash in ingested_at_by_hash
            or row is not submissions[0],
            "ingested_at": ingested_at_by_hash.get(
                payload_hash, submissions[0]["received_at"]
            ),
        }
        for payload_hash, submissions in tables.copies_by_hash().items()
        for row in submissions
    ]
    assert_matches(result, expected)


@parametrize_queries(requests.known_payloads)
def test_known_payloads(result, tables):
    submissions_by_hash = tables.copies_by_hash()
    expected = [
        row | {"stored_at": row["ingested_at"]}
        for row in tables["feedback"]
        if row["payload_hash"] in submissions_by_hash
    ]
    assert_matches(result, expected)


@parametrize_queries(requests.known_payload_screen)
def test_known_payload_screen(result, tables):
    stored_hashes = {row["payload_hash"] for row in tables["feedback"]}
    counts = {
        payload_hash: len(submissions)
        for payload_hash, submissions in tables.copies_by_hash().items()
    }
    assert {row["payload_hash"]: row["submission_count"] for row in result} == counts
    candidate_hashes = {row["payload_hash"] for row in result if row["maybe_stored"]}
    assert candidate_hashes >= stored_hashes & counts.keys()
    assert len(candidate_hashes - stored_hashes) <= 0.01 * len(
        counts.keys() - stored_hashes
    )


@parametrize_queries(requests.request_context)
def test_request_context(result, tables):
    context_by_id = {row["submission_id"]: row for row in result}
    correlation_id_counts = Counter(
        row["correlation_id"] for row in context_by_id.values()
    )
    assert len(context_by_id) == len(tables["submissions"])
    for submission in tables["submissions"]:
        row = context_by_id[submission["submission_id"]]
        assert {
            tier: row[f"{tier}_key"] for tier in ("ip", "token", "user")
        } == brute_force.quota_keys(submission)
        assert row["correlation_supplied"] == bool(submission["correlation_id"])
        if submission["correlation_id"]:
            assert row["correlation_id"] == submission["correlation_id"]
        else:
            assert (
                row["correlation_id"]
                and correlation_id_counts[row["correlation_id"]] == 1
            )


@parametrize_queries(requests.tracking_uniqueness_strict)
def test_tracking_uniqueness_strict(result, tables):
    table, expected = list(tables["feedback"]), []
    for row in brute_force.in_arrival_order(tables["submissions"]):
        blocked_since = brute_force.find_latest_conflict(row, table, 3600)
        expected.append(
            row | {"admitted": blocked_since is None, "blocked_since": blocked_since}
        )
        if blocked_since is None:
            table.append(row | {"ingested_at": row["received_at"]})
    assert_matches(result, expected)


@parametrize_queries(ingestion.ingest_requests)
def test_ingest_requests(result, tables):
    assert_matches(
        result,
        ReferenceService(tables["feedback"], tables["traces"]).answer_all(
            tables["raw_requests"]
        ),
    )


@parametrize_queries(ingestion.ingest_feedback)
def test_ingest_feedback(result, tables):
    service = ReferenceService(tables["feedback"], tables["traces"])
    service.answer_all(tables["submissions"])
    assert_matches(result, service.table)


@parametrize_queries(ingestion.ingest_warn_policies)
def test_ingest_warn_policies(result, tables):
    service = ReferenceService(
        tables["feedback"], tables["traces"], policies=ALL_CHECKS
    )
    assert_matches(result, service.answer_all(tables["submissions"]))


@parametrize_queries(ingestion.ingest_strict_policies)
def test_ingest_strict_policies(result, tables):
    service = ReferenceService(
        tables["feedback"], tables["traces"], policies=ALL_STRICT
    )
    assert_matches(result, service.answer_all(tables["submissions"]))


@parametrize_queries(ingestion.backfill_feedback)
def test_backfill_feedback(result, tables):
    service = ReferenceService(tables["feedback"], traces=None, quotas=None)
    service.answer_all(tables["submissions"])
    assert_matches(result, service.table[len(tables["feedback"]) :])


def get_counter_names(outcome: dict) -> list[str]:
    names = list(
        {warning.split("_")[0] + "_policy_warn" for warning in outcome["warnings"]}
    )
    if outcome["error"] == "rate_limited":
        return [*names, "rate_limited_" + outcome["details"][0].split()[0]]
    if outcome["error"]:
        return [
            *names,
            outcome["error"].replace("_id_policy_failed", "_policy_rejected"),
        ]
    return [
        *names,
        "accepted",
        "link_mode_" + outcome["link_mode"],
        *["dedup_hit"] * outcome["was_duplicate"],
    ]


@parametrize_queries(ingestion.outcome_counters)
def test_outcome_counters(result, tables):
    outcomes = ReferenceService(
        tables["feedback"], tables["traces"], policies=ALL_CHECKS
    ).answer_all(tables["submissions"])
    totals = Counter(
        name for outcome in outcomes for name in get_counter_names(outcome)
    )
    assert_matches(
        result,
        [{"counter_name": name, "total": total} for name, total in totals.items()],
    )


@parametrize_queries(ingestion.stored_outcome_counters)
def test_stored_outcome_counters(result, tables):
    outcomes = ReferenceService(
        tables["feedback"], tables["traces"], policies=ALL_STRICT
    ).answer_all(tables["submissions"])
    daily_totals = Counter(
        (outcome["received_at"].date(), name)
        for outcome in outcomes
        for name in get_counter_names(outcome)
    )
    running_totals, expected = Counter(), []
    for (date, name), total in sorted(daily_totals.items()):
        running_totals[name] += total
        expected.append(
            {
                "outcome_date": date,
                "counter_name": name,
                "day_total": total,
                "running_total": running_totals[name],
            }
        )
    assert_matches(result, expected)


@parametrize_queries(ingestion.ingest_scheduled_runs)
def test_ingest_scheduled_runs(result, tables):
    outcomes = ReferenceService(tables["feedback"], tables["traces"]).answer_all(
        tables["submission_deliveries"]
    )
    for outcome in outcomes:
        outcome["run_no"] = 1 + sum(
            outcome["received_at"] >= NOW - timedelta(days=days) for days in (5, 3, 1)
        )
    assert_matches(result, outcomes)


@parametrize_queries(streams.ingest_stream_late_requests)
def test_ingest_stream_late_requests(result, tables):
    service, deliveries, outcomes = (
        ReferenceService(tables["feedback"], tables["traces"]),
        tables["submission_deliveries"],
        [],
    )
    for batch_no in sorted({row["batch_no"] for row in deliveries}):
        outcomes += service.answer_all(
            [row for row in deliveries if row["batch_no"] == batch_no]
        )
    assert_matches(
        result,
        [
            outcome | {"is_late": outcome["judged_at"] > outcome["received_at"]}
            for outcome in outcomes
        ],
    )
    assert {row["status_code"] for row in result if row["is_late"]} >= {200, 429}


@parametrize_queries(housekeeping.purge_rejected_payloads)
def test_purge_rejected_payloads(result, tables):
    outcomes = ReferenceService(tables["feedback"], tables["traces"]).answer_all(
        tables["raw_requests"]
    )
    rejected = [outcome for outcome in outcomes if outcome["error"]]
    for outcome in rejected:
        payload = brute_force.parse_json_object(outcome["body"]) or {}
        outcome["purge_id"] = brute_force.find_first_matching_purge(
            payload, outcome["received_at"], tables["purge_requests"], NOW
        )
        outcome["body"] = outcome["body"] if outcome["purge_id"] is None else None
    assert_matches(result, rejected)


@parametrize_queries(housekeeping.feedback_by_catalog_name)
def test_feedback_by_catalog_name(result, tables):
    def summarize_stage(stage_no: int, table: list[dict]) -> list[dict]:
        groups = defaultdict(list)
        for row in table:
            groups[row["pims"], row["link_mode"]].append(row)
        return [
            rows[0]
            | {
                "stage_no": stage_no,
                "feedback_rows": len(rows),
                "linked_traces": len(
                    {row["link_target_trace_id"] for row in rows} - {None}
                ),
                "first_ingested_at": min(row["ingested_at"] for row in rows),
                "last_ingested_at": max(row["ingested_at"] for row in rows),
            }
            for rows in groups.values()
        ]

    service = ReferenceService(tables["feedback"], traces=None, quotas=None)
    expected = summarize_stage(0, service.table)
    service.answer_all(tables["submissions"])
    expected += summarize_stage(1, service.table)
    brute_force.reconcile_links(
        service.table, tables["trace_index"], BacklogLimits(720, 1_000_000), NOW
    )
    retained = [
        row for row in service.table if NOW - row["ingested_at"] <= timedelta(days=30)
    ]
    assert_matches(
        result,
        expected + summarize_stage(2, service.table) + summarize_stage(3, retained),
    )


@parametrize_queries(streams.ingest_stream)
def test_ingest_stream(result, tables):
    service = ReferenceService(tables["feedback"], tables["traces"])
    service.answer_all(tables["raw_requests"])
    assert_matches(result, service.table[len(tables["feedback"]) :])


@parametrize_queries(streams.dedup_stream)
def test_dedup_stream(result, tables):
    expected = [
        submissions[0]
        | {
            "first_submission_id": submissions[0]["submission_id"],
            "first_received_at": submissions[0]["received_at"],
            "last_received_at": submissions[-1]["received_at"],
            "deliveries": len(submissions),
        }
        for submissions in tables.copies_by_hash().values()
    ]
    assert_matches(result, expected)


@parametrize_queries(streams.request_counters_stream)
def test_request_counters_stream(result, tables):
    totals = Counter()
    for row in tables["raw_requests"]:
        parsed = brute_force.parse(row["body"])
        outcome = "parse_failed"
        if not parsed["parse_error"]:
            outcome = (
                "validation_failed"
                if brute_force.get_validation_errors(parsed)
                else "valid"
            )
        totals[
            row["received_at"].replace(minute=0, second=0, microsecond=0), outcome
        ] += 1
    expected = [
        {"hour_start": hour, "outcome": kind, "requests": total}
        for (hour, kind), total in totals.items()
    ]
    assert_matches(result, expected)


@parametrize_queries(streams.link_stream)
def test_link_stream(result, tables):
    tables.run_linker(tables["feedback"])
    assert_matches(result, tables["feedback"])


@parametrize_queries(streams.link_stream_restart)
def test_link_stream_restart(result, tables):
    batches = tables.run_linker(tables["feedback"])
    linked = [
        row | {"batch_no": batch["batch_no"]}
        for batch in batches
        for rows in batch["passes"]
        for row in rows
    ]
    assert_matches(result, linked)


@parametrize_queries(streams.microbatch_audit)
def test_microbatch_audit(result, tables):
    count_columns = (
        "linked_by_trace_id",
        "linked_by_tracking_id",
        "reconciled_by_trace_id",
        "reconciled_by_tracking_id",
    )
    expected = [
        {
            "batch_no": batch["batch_no"],
            "input_row_count": len(batch["input"]),
            "index_rows": len(batch["index"]),
            **{name: len(rows) for name, rows in zip(count_columns, batch["passes"])},
            "unmatched_after": batch["unmatched"],
        }
        for batch in tables.run_linker(tables["feedback"])
    ]
    assert_matches(result, expected)


@parametrize_queries(streams.feedback_lifecycle)
def test_feedback_lifecycle(result, tables):
    service = ReferenceService(tables["feedback"], tables["traces"])
    service.answer_all(tables["submissions"])
    index = tables.run_linker(service.table)[-1]["index"]
    brute_force.reconcile_links(
        service.table, index, BacklogLimits(720, 1_000_000), NOW
    )
    flagged_rows = [
        row | {"is_new": position >= len(tables["feedback"])}
        for position, row in enumerate(service.table)
    ]
    assert_matches(
        result,
        [row for row in flagged_rows if NOW - row["ingested_at"] <= timedelta(days=30)],
    )


@parametrize_queries(streams.ingest_and_link_live)
def test_ingest_and_link_live_preserves_all_rows_and_links(result, tables):
    service = ReferenceService(tables["feedback"], tables["traces"])
    service.answer_all(tables["raw_requests"])
    index = tables.run_linker([])[-1]["index"]
    trace_ids, tracking_ids = (
        {entry[key] for entry in index} for key in ("trace_id", "tracking_id")
    )
    all_traces = tables["trace_index"] + brute_force.normalize_traces(tables["traces"])
    valid_id_pairs = {(entry["tracking_id"], entry["trace_id"]) for entry in all_traces}
    valid_id_pairs |= {
        ((entry["tags"] or {}).get("tracking_id"), entry["trace_id"])
        for entry in tables["traces"]
    }

    assert sorted(row["payload_hash"] for row in result) == sorted(
        row["payload_hash"] for row in service.table
    )
    result_by_hash = {row["payload_hash"]: row for row in result}
    for position, reference_row in enumerate(service.table):
        row = result_by_hash[reference_row["payload_hash"]]
        assert row["is_new"] == (position >= len(tables["feedback"]))
        if not row["is_new"] and reference_row["link_mode"] != "no_match":
            assert all(row[name] == reference_row[name] for name in LINK_FIELDS)
        elif row["link_mode"] == "no_match":
            assert (
                reference_row["trace_id"] not in trace_ids
                and reference_row["tracking_id"] not in tracking_ids
            )
        elif row["link_mode"] == "trace_id_match":
            assert row["link_target_trace_id"] == reference_row["trace_id"] in trace_ids
        else:
            assert (
                reference_row["tracking_id"],
                row["link_target_trace_id"],
            ) in valid_id_pairs


@parametrize_queries(linking.reconcile_until_stable)
def test_reconcile_until_stable(result, tables):
    feedback = tables["feedback"]
    index = tables["trace_index"]
    recent = [
        row for row in feedback if NOW - row["ingested_at"] <= timedelta(hours=720)
    ]
    backlog = [row for row in recent if row["link_mode"] == "no_match"]
    for sweep_no in count(1):
        by_trace, by_tracking = brute_force.reconcile_links(
            feedback, index, BacklogLimits(720, math.ceil(len(backlog) / 2)), NOW
        )
        for row in by_trace + by_tracking:
            row["sweep_no"] = sweep_no
        if not by_trace + by_tracking:
            break
    for row in backlog:
        has_match = any(
            entry[key] == row[key]
            for entry in index
            for key in ("trace_id", "tracking_id")
        )
        row["starved"] = row.setdefault("sweep_no") is None and has_match
    assert_matches(result, backlog)


@parametrize_queries(audits.feedback_integrity_audit)
def test_feedback_integrity_audit(result, tables):
    known_trace_ids = {
        row["trace_id"]
        for name in ("trace_index", "traces", "trace_archive")
        for row in tables[name]
    }
    expected = []
    for row in tables["feedback"]:
        mode = row["link_mode"]
        target = row["link_target_trace_id"]
        match_count = row["link_match_count"]
        scores_in_range = all(
            score is None or 1 <= score <= 5
            for score in (row["feedback_score_1"], row["feedback_score_2"])
        )
        count_valid_by_mode = {
            "no_match": match_count == 0,
            "trace_id_match": match_count == 1,
            "tracking_id_exact_match": match_count == 1,
            "tracking_id_recent_match": match_count > 1,
        }
        target_disallowed = mode == "no_match" or (
            mode == "trace_id_match" and target != row["trace_id"]
        )
        findings = {
            "score_out_of_range": not scores_in_range,
            "hash_mismatch": scores_in_range
            and brute_force.identity(row)["payload_hash"] != row["payload_hash"],
            "id_mismatch": row["feedback_id"] != "fb_" + row["payload_hash"][:16],
            "unknown_mode": mode not in count_valid_by_mode,
            "wrong_count": not count_valid_by_mode.get(mode, True),
            "missing_target": mode != "no_match" and target is None,
            "wrong_target": target is not None and target_disallowed,
            "dangling_target": target is not None and target not in known_trace_ids,
        }
        expected += [
            row | {"finding": finding}
            for finding, detected in findings.items()
            if detected
        ]
    assert_matches(result, expected)


@parametrize_queries(streams.ingest_stream)
@pytest.mark.parametrize("data_dir", ["hostile"], indirect=True)
def test_streams_do_not_leak_tokens_to_checkpoint_dir(spark, result):
    """Check the replay files written by all the queries above. Every token in the generated tables contains "made-up"."""
    replay_files = list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob(
            "thumbtrace-*/*/inbox/*/*.parquet"
        )
    )
    assert any("token_key" in pq.read_schema(file).names for file in replay_files)
    assert not [
        file
        for file in replay_files
        if "made-up" in str(pq.ParquetFile(file).read().to_pydict())
    ]
