"""Jobs that delete feedback. The trace index is never modified.

Only date partitions with deletions are rewritten, and they are committed together once all are complete. Superseded
directories are listed in the job's event log; deleted rows remain in storage until the owner removes those directories.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from thumbtrace.functions.outcomes import ACCEPTED
from thumbtrace.functions.times import current_time
from thumbtrace.operators.purging import (
    find_deletions,
    matches_rule,
    extract_rejected_senders,
    normalize_purge_requests,
)
from thumbtrace.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    FEEDBACK_KEY_COLUMNS,
    PURGE_REQUESTS_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from thumbtrace.settings import PurgeRule
from thumbtrace.sources.journal import EventLogger
from thumbtrace.sources.scratch import Scratch
from thumbtrace.sources.tables import FeedbackTable, OutcomeTable, Table

DELETION_SCHEMA = schema(feedback_id=STRING, ingested_at=TIMESTAMP, purge_id=BIGINT)


class PurgeReport(NamedTuple):
    """The rows deleted in this run, each with its `purge_id`, and the requests rejected for having no condition."""

    deleted: DataFrame
    refused: DataFrame


def purge(
    spark: SparkSession,
    feedback_path: str,
    rule: PurgeRule,
    dry_run: bool = False,
    now: datetime | None = None,
    journal: str | None = None,
) -> int:
    """Delete the rows that match the rule and return their count. A dry run only counts them."""
    table = FeedbackTable(spark, feedback_path).require()
    should_delete = matches_rule(rule, now or current_time())
    matched_count = table.payloads().filter(should_delete).count()
    if matched_count and not dry_run:
        table.rewrite_dates(
            table.payloads().filter(should_delete), lambda df: df.filter(~should_delete)
        )
    _record(table, journal, matched_rows=matched_count, dry_run=dry_run)
    return matched_count


def purge_rejected_payloads(
    spark: SparkSession,
    outcomes: str,
    rule: PurgeRule,
    dry_run: bool = False,
    now: datetime | None = None,
    journal: str | None = None,
) -> int:
    """Null out the payloads of rejected requests that match the rule and return their count. Outcome rows are kept.

    A non-JSON body has no identifiable sender, so only a retention rule can match it.
    """
    table = OutcomeTable(spark, outcomes).require()
    senders = extract_rejected_senders(
        table.read().filter("rejected_payload IS NOT NULL")
    )
    purge_targets = senders.filter(
        matches_rule(rule, now or current_time())
    ).selectExpr(*ARRIVAL_ORDER, "bigint(NULL) AS purge_id")
    matched_count = (
        purge_targets.count() if dry_run else _erase_payloads(table, purge_targets)
    )
    _record(table, journal, matched_rows=matched_count, dry_run=dry_run)
    return matched_count


def process_purge_queue(
    requests: DataFrame,
    feedback_path: str,
    report_path: str,
    now: datetime | None = None,
    journal: str | None = None,
    outcomes: str | None = None,
) -> PurgeReport:
    """Apply a queue of purge requests to the feedback table and, if given, to the rejected payloads in `outcomes`.

    Deletions are appended to `<report_path>/deleted` before they are applied, so none goes unrecorded. Requests without
    a condition go to `<report_path>/refused`. Each redacted outcome records the matching request in `purge_id`.
    """
    spark = requests.sparkSession
    now = now or current_time()
    feedback_table = FeedbackTable(spark, feedback_path).require()
    outcome_table = outcomes and OutcomeTable(spark, outcomes).require()
    rejected_requests = Table(
        spark, f"{report_path}/refused", PURGE_REQUESTS_SCHEMA
    ).append(normalize_purge_requests(requests).filter("refused"))
    deletions = Table(spark, f"{report_path}/deleted", DELETION_SCHEMA).append(
        find_deletions(feedback_table.payloads(), requests, now)
    )
    matched_count = deletions.count()
    if matched_count:
        feedback_table.rewrite_dates(
            deletions,
            lambda df: df.join(deletions, list(FEEDBACK_KEY_COLUMNS), "left_anti"),
        )
    _record(
        feedback_table,
        journal,
        matched_rows=matched_count,
        refused_requests=rejected_requests.count(),
    )
    if outcome_table:
        senders = extract_rejected_senders(
            outcome_table.read().filter(
                f"status_code != {ACCEPTED} AND purge_id IS NULL"
            )
        )
        _record(
            outcome_table,
            journal,
            matched_rows=_erase_payloads(
                outcome_table, find_deletions(senders, requests, now, key=ARRIVAL_ORDER)
            ),
        )
    return PurgeReport(deletions, rejected_requests)


def _erase_payloads(outcomes: OutcomeTable, purge_targets: DataFrame) -> int:
    """Null out the payloads of the target requests, record each one's `purge_id`, and return their count."""

    def redact_payloads(df: DataFrame) -> DataFrame:
        joined = df.join(
            purge_targets.selectExpr("submission_id", "struct(purge_id) AS erasure"),
            "submission_id",
            "left",
        )
        retained_payload = when(isnull("erasure"), col("rejected_payload"))
        return joined.withColumns(
            {
                "rejected_payload": retained_payload,
                "purge_id": coalesce("erasure.purge_id", "purge_id"),
            }
        )

    with Scratch(outcomes.spark) as scratch:
        purge_targets, matched_count = scratch.keep_counted(purge_targets)
        if matched_count:
            outcomes.rewrite_dates(purge_targets, redact_payloads)
    return matched_count


def _record(table: Table, journal: str | None, **event_fields) -> None:
    # A previous attempt may have failed after rewriting the data but before refreshing the views.
    table.refresh_views()
    EventLogger(table.spark, journal).record(
        "purge_complete",
        table=table.location,
        **event_fields,
        superseded_folders=table.superseded(),
    )
