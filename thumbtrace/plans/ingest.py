"""Ingest job: record an outcome for each request and store each new payload once, linked to its trace."""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, unix_micros

from thumbtrace.operators.admission import (
    AdmissionResult,
    decide_admission,
    build_feedback_rows,
    get_quota_usage,
    precheck_requests,
    hash_auth_tokens,
)
from thumbtrace.operators.deduplication import filter_unprocessed
from thumbtrace.operators.linking import count_clamped
from thumbtrace.operators.policies import require_valid_pattern
from thumbtrace.operators.quotas import with_effective_time
from thumbtrace.operators.traces import TraceLookups
from thumbtrace.schemas import OUTCOMES_SCHEMA, QUOTA_USAGE_SCHEMA
from thumbtrace.settings import IdValidationPolicies, RateLimits
from thumbtrace.sources.inputs import (
    create_empty_df,
    read_traces,
    repartition_for_parallelism,
)
from thumbtrace.sources.journal import EventLogger
from thumbtrace.sources.ledger import QuotaStateStore
from thumbtrace.sources.scratch import Scratch
from thumbtrace.sources.tables import FeedbackTable, OutcomeTable


@dataclass(frozen=True)
class IngestJob:
    """An ingest job's table locations and settings. Only one job may write to a feedback table at a time.

    Without `traces`, feedback is stored unlinked for a later sweep to link. `quotas=None` disables rate limiting.
    """

    spark: SparkSession
    feedback: str
    outcomes: str
    traces: str | None = None
    quotas: RateLimits | None = RateLimits()
    policies: IdValidationPolicies = IdValidationPolicies()
    journal: str | None = None

    def __post_init__(self) -> None:
        self.feedback_table.require()
        for pattern in (self.policies.trace_pattern, self.policies.tracking_pattern):
            require_valid_pattern(self.spark, pattern)

    @property
    def feedback_table(self) -> FeedbackTable:
        """The table that stores accepted payloads."""
        return FeedbackTable(self.spark, self.feedback)

    @property
    def outcome_table(self) -> OutcomeTable:
        """The table that stores the outcome of each request."""
        return OutcomeTable(self.spark, self.outcomes)

    @property
    def ledger(self) -> QuotaStateStore:
        """The state store for each run's watermark and quota usage."""
        return QuotaStateStore(self.spark, self.outcomes)

    def trace_facts(self) -> TraceLookups | None:
        """Build lookups from the current trace log, or return None if no log is configured."""
        return (
            TraceLookups.of(read_traces(self.spark, self.traces))
            if self.traces
            else None
        )

    def run(
        self, requests: DataFrame, trace_lookups: TraceLookups | None = None
    ) -> None:
        """Ingest unprocessed raw requests or typed submissions, using `trace_lookups` if given or else the trace log.

        A run writes its outcomes, then its feedback rows, then its quota state. An interrupted run is first recovered
        from its recorded outcomes. Other already processed requests consume no quota and store nothing, so a rerun
        does not restore purged data.
        """
        requests = repartition_for_parallelism(hash_auth_tokens(requests))
        last_run_no = self.outcome_table.appends()
        with Scratch(self.spark) as scratch:
            if not self.ledger.is_done(last_run_no):
                self._complete(last_run_no, requests, scratch)
            previous_state = self.ledger.after(last_run_no)
            prechecked, stats = _precheck_with_stats(
                self._unanswered(requests) if last_run_no else requests,
                previous_state.clock,
                scratch,
            )
            outcomes, accepted = AdmissionResult.earlier(
                prechecked, create_empty_df(self.spark, OUTCOMES_SCHEMA)
            )
            if stats["requests"]:
                trace_lookups, stored = (
                    trace_lookups or self.trace_facts(),
                    self.feedback_table.payloads(),
                )
                trace_lookups = trace_lookups and trace_lookups.asked_by(prechecked)
                outcomes, accepted = decide_admission(
                    prechecked,
                    stored,
                    trace_lookups,
                    self.quotas,
                    self.policies,
                    scratch,
                    previous_state.spent,
                )
            link_metrics = Observation()
            outcomes = outcomes.withColumn("run_no", lit(last_run_no + 1)).observe(
                link_metrics, count_clamped()
            )
            self._follow_up(
                last_run_no + 1,
                prechecked,
                AdmissionResult(self.outcome_table.append(outcomes), accepted),
                stats["clock"],
            )
        EventLogger(self.spark, self.journal).record(
            "ingest_complete", run_no=last_run_no + 1, **stats, **link_metrics.get
        )

    def _unanswered(self, requests: DataFrame) -> DataFrame:
        # When ids increase over time, this lower bound lets the scan skip older files using their statistics.
        min_submission_id = requests.select(F.min("submission_id")).scalar()
        processed_ids = (
            self.outcome_table.read()
            .select("submission_id")
            .filter(col("submission_id") >= min_submission_id)
        )
        return filter_unprocessed(requests, processed_ids)

    def _complete(self, run_no: int, requests: DataFrame, scratch: Scratch) -> None:
        outcomes = self.outcome_table.read().filter(col("run_no") == run_no)
        run_requests = requests.join(outcomes, "submission_id", "left_semi")
        prechecked, stats = _precheck_with_stats(
            run_requests, self.ledger.after(run_no - 1).clock, scratch
        )
        if stats["requests"] < outcomes.count():
            raise ValueError(
                f"run {run_no} stopped midway; ingest its requests again before any others"
            )
        admission = AdmissionResult.earlier(prechecked, outcomes)
        self._follow_up(
            run_no,
            prechecked,
            admission,
            stats["clock"],
            stored=self.feedback_table.payloads(),
        )
        EventLogger(self.spark, self.journal).record(
            "ingest_recovered", run_no=run_no, **stats
        )

    def _follow_up(
        self,
        run_no: int,
        prechecked: DataFrame,
        admission: AdmissionResult,
        watermark: int | None,
        stored: DataFrame | None = None,
    ) -> None:
        """Write a run's feedback rows and quota state, skipping payloads already `stored` before an interruption."""
        feedback_rows = build_feedback_rows(admission.accepted, admission.outcomes)
        feedback_rows = (
            feedback_rows
            if stored is None
            else feedback_rows.join(stored, "payload_hash", "left_anti")
        )
        self.feedback_table.append(
            feedback_rows,
            label=sha256(f"{self.outcomes} {run_no} {watermark}".encode()).hexdigest(),
        )
        if self.quotas:
            self.ledger.close(
                run_no,
                get_quota_usage(prechecked, admission.outcomes),
                watermark,
                self.quotas.window_seconds,
            )
        else:
            self.ledger.close(
                run_no,
                create_empty_df(self.spark, QUOTA_USAGE_SCHEMA),
                watermark,
                window_seconds=None,
            )


def _precheck_with_stats(
    requests: DataFrame, watermark: int | None, scratch: Scratch
) -> tuple[DataFrame, dict]:
    """Return the prechecked requests and their stats: total count, late count and updated watermark (`clock`)."""
    return scratch.keep_measured(
        precheck_requests(with_effective_time(requests, watermark)),
        requests=count("*"),
        late_requests=expr("count_if(judged_at > received_at)"),
        clock=coalesce(F.max(unix_micros("judged_at")), lit(watermark)),
    )
