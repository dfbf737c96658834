"""Compare queries that can be expressed in SQL with their DuckDB equivalents."""

from tests.support import assert_same_rows, parametrize_queries, run_duckdb_query
from thumbtrace.queries import (
    audits,
    audits_sql,
    housekeeping,
    housekeeping_sql,
    insights,
    insights_sql,
    linking,
    linking_sql,
    requests,
    requests_sql,
    streams,
    streams_sql,
)

STATEMENTS = {
    requests.validate_submissions: requests_sql.VALIDATION_ERRORS,
    requests.validation_error_report: requests_sql.ERRORS_BY_APPLICATION,
    requests.sliding_window_quota: requests_sql.IP_QUOTA,
    requests.tiered_quotas: requests_sql.TIERED_QUOTAS,
    requests.quota_peak_load: requests_sql.PEAK_LOAD,
    requests.id_format_policy: requests_sql.FORMAT_ISSUES,
    requests.trace_age_policy: requests_sql.TRACE_AGES,
    requests.tracking_recent_duplicates: requests_sql.RECENT_DUPLICATES,
    requests.policy_decisions: requests_sql.POLICY_DECISIONS,
    requests.policy_mode_matrix: requests_sql.POLICY_MODE_EFFECTS,
    linking.normalize_traces: linking_sql.NORMALIZED_TRACES,
    linking.normalize_archive_traces: linking_sql.NORMALIZED_ARCHIVE,
    linking.upsert_trace_index: linking_sql.MERGED_INDEX,
    linking.tracking_candidates: linking_sql.TRACKING_CANDIDATES,
    linking.link_submissions: linking_sql.SUBMISSION_LINKS,
    linking.relink_by_trace_id: linking_sql.LINKS_TO_DELIVERED_TRACES,
    linking.relink_by_tracking_id: linking_sql.LINKS_TO_DELIVERED_CONVERSATIONS,
    linking.unmatched_backlog: linking_sql.BACKLOG_QUEUES,
    linking.reconcile_sweep: linking_sql.LINKS_AFTER_SWEEP,
    linking.rebuild_index_and_relink: linking_sql.LINKS_TO_REBUILT_INDEX,
    linking.windowed_link_candidates: linking_sql.RECENT_TRACES,
    streams.quota_stream: streams_sql.USER_QUOTA,
    streams.tracking_candidates_stream: streams_sql.CURRENT_CANDIDATES,
    streams.claimed_trace_stream: streams_sql.CONFIRMED_CLAIMS,
    housekeeping.provision_tables: housekeeping_sql.COLUMN_PROFILES,
    housekeeping.purge_by_retention: housekeeping_sql.WITHIN_RETENTION,
    housekeeping.purge_by_key: housekeeping_sql.WITHOUT_KIOSK_DEFAULTS,
    housekeeping.purge_preview: housekeeping_sql.PAST_RETENTION,
    housekeeping.purge_request_batch: housekeeping_sql.DELETIONS,
    housekeeping.purge_dry_run: housekeeping_sql.MATCHES_PER_REQUEST,
    housekeeping.purge_index_leftovers: housekeeping_sql.ORPHANED_INDEX_ROWS,
    housekeeping.feedback_with_traces: housekeeping_sql.RATED_CALLS,
    housekeeping.feedback_by_ingest_date: housekeeping_sql.ROWS_PER_INGEST_DATE,
    audits.changed_retries: audits_sql.UNDETECTED_RETRIES,
    audits.index_drift_audit: audits_sql.INDEX_DRIFT,
    audits.unmatched_diagnosis: audits_sql.UNMATCHED_CAUSES,
    audits.stale_link_audit: audits_sql.STALE_LINKS,
    audits.tracking_source_audit: audits_sql.TRACKING_SOURCES,
    audits.trace_lateness: audits_sql.TRACE_LATENESS,
    audits.hot_tracking_ids: audits_sql.FREQUENT_TRACKING_IDS,
    audits.tracking_id_groups: audits_sql.CONVERSATION_GROUPS,
    audits.request_log_outcomes: audits_sql.REQUEST_HISTORIES,
    audits.linker_log_health: audits_sql.LINKER_HEALTH,
    insights.model_feedback_scores: insights_sql.MODEL_SCORES,
    insights.feedback_rollup: insights_sql.SATISFACTION_ROLLUP,
    insights.link_coverage_daily: insights_sql.DAILY_COVERAGE,
    insights.tracking_fallback_accuracy: insights_sql.FALLBACK_ACCURACY,
}


@parametrize_queries(*STATEMENTS)
def test_query_matches_reference_sql(result, data_dir, query):
    expected = run_duckdb_query(data_dir, STATEMENTS[query])
    assert_same_rows(result, expected)
    assert list(result[0]) == list(expected[0])
