"""Expected output schema of each query. Downstream consumers depend on the column names, order and types."""

_FEEDBACK = """
    feedback_id string, tracking_id string, trace_id string, site_id string, user_id string, pims_id string,
    pims string, feedback_boolean boolean, feedback_score_1 double, feedback_score_2 double,
    feedback_comment_1 string, feedback_comment_2 string, timestamp timestamp, schema_version string,
    ingested_at timestamp, source_app string, service_name string, consumer_id string, request_id string,
    payload_hash string, link_mode string, link_target_trace_id string, link_window_seconds int,
    link_match_count int, link_reason string, auth_subject string, auth_scopes string, is_valid boolean,
    validation_errors array<string>"""
_LINKS = "feedback_id string, link_mode string, link_target_trace_id string, link_match_count int, link_reason string"

COLUMNS = {
    "approx_feedback_delay": """
        link_mode string, linked_rows bigint, p50_seconds double, p90_seconds double, p99_seconds double""",
    "approx_feedback_reach": """
        pims string, period string, feedback_rows bigint, approx_users bigint, approx_conversations bigint""",
    "approx_request_latency": """
        log_date date, path string, requests bigint, throttled bigint, server_errors bigint, p50_ms bigint,
        p95_ms bigint, p99_ms bigint""",
    "backfill_feedback": _FEEDBACK,
    "changed_retries": "feedback_id string, original_feedback_id string, retry_no int, delay_seconds double",
    "claimed_trace_stream": "submission_id bigint, trace_id string, trace_logged_at timestamp, wait_seconds double",
    "complaint_themes": """
        theme string, example string, model string, prompt_version string, complaints bigint, share_of_theme double,
        lift double""",
    "dedup_stream": """
        payload_hash string, feedback_id string, first_submission_id bigint, first_received_at timestamp,
        last_received_at timestamp, deliveries bigint""",
    "feedback_by_catalog_name": """
        stage_no int, pims string, link_mode string, feedback_rows bigint, linked_traces bigint,
        first_ingested_at timestamp, last_ingested_at timestamp""",
    "feedback_by_ingest_date": """
        ingest_date date, feedback_rows bigint, unmatched_rows bigint, first_ingested_at timestamp,
        last_ingested_at timestamp""",
    "feedback_integrity_audit": "feedback_id string, finding string",
    "feedback_lifecycle": """
        payload_hash string, feedback_id string, ingested_at timestamp, link_mode string,
        link_target_trace_id string, link_match_count int, link_reason string, is_new boolean""",
    "feedback_rollup": """
        grain string, pims string, site_id string, opinions bigint, thumbs_up bigint, thumbs_down bigint,
        mean_score_1 double""",
    "feedback_with_traces": """
        feedback_id string, ingested_at timestamp, pims string, link_mode string, feedback_boolean boolean,
        feedback_score_1 double, feedback_score_2 double, trace_id string, model string, prompt_version string,
        request_time timestamp, trace_state string, execution_duration_ms bigint""",
    "hot_tracking_ids": "tracking_id string, approx_rows bigint, total_rows bigint",
    "id_format_policy": "submission_id bigint, trace_issue string, tracking_issue string",
    "index_drift_audit": "trace_id string, finding string, index_rows bigint",
    "infer_verdict_from_comments": "feedback_id string, data_split string, p_positive double, verdict boolean",
    "ingest_and_link_live": """
        payload_hash string, feedback_id string, ingested_at timestamp, link_mode string,
        link_target_trace_id string, link_match_count int, link_reason string, is_new boolean""",
    "ingest_feedback": _FEEDBACK,
    "ingest_receipts": """
        submission_id bigint, feedback_id string, already_stored boolean, first_submission_id bigint,
        was_duplicate boolean, ingested_at timestamp""",
    "ingest_requests": """
        submission_id bigint, status_code int, error string, details array<string>, retry_after int,
        feedback_id string, link_mode string, was_duplicate boolean""",
    "ingest_scheduled_runs": """
        submission_id bigint, run_no int, status_code int, error string, details array<string>, retry_after int,
        feedback_id string, link_mode string, was_duplicate boolean""",
    "ingest_stream": _FEEDBACK,
    "ingest_stream_late_requests": """
        submission_id bigint, batch_no int, judged_at timestamp, is_late boolean, status_code int, error string,
        details array<string>, retry_after int, feedback_id string, link_mode string, was_duplicate boolean,
        ingested_at timestamp""",
    "ingest_strict_policies": """
        submission_id bigint, status_code int, error string, details array<string>, retry_after int,
        feedback_id string, link_mode string, was_duplicate boolean""",
    "ingest_warn_policies": """
        submission_id bigint, status_code int, error string, details array<string>, warnings array<string>,
        feedback_id string, was_duplicate boolean""",
    "known_payload_screen": "payload_hash string, submission_count bigint, maybe_stored boolean",
    "known_payloads": "payload_hash string, stored_at timestamp",
    "learn_link_choice": "feedback_id string, candidate_count bigint, chosen_trace_id string",
    "link_coverage_daily": """
        ingest_date date, pims string, feedback_rows bigint, by_trace_id bigint, by_tracking_exact bigint,
        by_tracking_recent bigint, unmatched bigint, reconciled bigint, link_rate double, link_rate_7d double""",
    "link_stream": _LINKS,
    "link_stream_restart": """
        feedback_id string, batch_no int, link_mode string, link_target_trace_id string, link_match_count int,
        link_reason string""",
    "link_submissions": """
        submission_id bigint, link_mode string, link_target_trace_id string, link_window_seconds int,
        link_match_count int, link_reason string""",
    "linker_log_health": """
        process_name string, batch_id bigint, starts bigint, failures bigint, outcome string, elapsed_ms bigint,
        overran boolean, slowest_stage string""",
    "microbatch_audit": """
        batch_no int, input_row_count bigint, index_rows bigint, linked_by_trace_id bigint,
        linked_by_tracking_id bigint, reconciled_by_trace_id bigint, reconciled_by_tracking_id bigint,
        unmatched_after bigint""",
    "model_feedback_scores": """
        model string, prompt_version string, trace_count bigint, rated_traces bigint, feedback_rows bigint,
        positive_rate double, mean_score_1 double, mean_score_2 double""",
    "normalize_archive_traces": "trace_id string, tracking_id string, request_time timestamp",
    "normalize_traces": "trace_id string, tracking_id string, request_time timestamp",
    "outcome_counters": "counter_name string, total bigint",
    "parse_requests": """
        submission_id bigint, parse_error string, schema_version string, tracking_id string, trace_id string,
        site_id string, user_id string, pims_id string, pims string, feedback_boolean boolean,
        feedback_score_1 double, feedback_score_2 double, feedback_comment_1 string, feedback_comment_2 string,
        timestamp string, source_app string, service_name string, consumer_id string, request_id string""",
    "payload_identity": "submission_id bigint, canonical_payload string, payload_hash string, feedback_id string",
    "policy_decisions": "submission_id bigint, error string, details array<string>, warnings array<string>",
    "policy_mode_matrix": """
        trace_policy string, tracking_policy string, trace_rejected bigint, trace_warned bigint,
        tracking_rejected bigint, tracking_warned bigint, passed bigint""",
    "predict_negative_feedback": "trace_id string, training_examples bigint, p_negative double",
    "provision_tables": """
        table_name string, column_no int, column_name string, data_type string, row_count bigint, null_count bigint""",
    "purge_by_key": _FEEDBACK,
    "purge_by_retention": _FEEDBACK,
    "purge_dry_run": """
        purge_id bigint, refused boolean, matched_rows bigint, oldest_ingested_at timestamp,
        newest_ingested_at timestamp""",
    "purge_index_leftovers": "tracking_id string, trace_id string, index_rows bigint, deleted_feedback bigint",
    "purge_preview": "feedback_id string, ingested_at timestamp, tracking_id string, user_id string, pims string",
    "purge_rejected_payloads": "submission_id bigint, status_code int, error string, purge_id bigint, body string",
    "purge_request_batch": "feedback_id string, ingested_at timestamp, purge_id bigint",
    "quota_peak_load": "quota_key string, requests bigint, peak_requests bigint, peak_at timestamp, over_limit boolean",
    "quota_stream": "submission_id bigint, user_id string, admitted boolean, retry_after int",
    "rebuild_index_and_relink": _LINKS,
    "reconcile_sweep": _LINKS,
    "reconcile_until_stable": """
        feedback_id string, sweep_no int, starved boolean, link_mode string, link_target_trace_id string,
        link_match_count int, link_reason string""",
    "relink_by_trace_id": _LINKS,
    "relink_by_tracking_id": _LINKS,
    "request_context": """
        submission_id bigint, ip_key string, token_key string, user_key string, correlation_supplied boolean,
        correlation_id string""",
    "request_counters_stream": "hour_start timestamp, outcome string, requests bigint",
    "request_log_outcomes": """
        correlation_id string, first_seen timestamp, last_seen timestamp, event_names array<string>,
        attempts bigint, last_status int, total_latency_ms bigint""",
    "sliding_window_quota": "submission_id bigint, quota_key string, admitted boolean, retry_after int",
    "stale_link_audit": "feedback_id string, finding string, current_target string, current_count bigint",
    "stored_outcome_counters": "outcome_date date, counter_name string, day_total bigint, running_total bigint",
    "tiered_quotas": "submission_id bigint, refused_by string, retry_after int",
    "trace_age_policy": "submission_id bigint, trace_time timestamp, age_seconds double, issue string",
    "trace_lateness": """
        logged_date date, trace_count bigint, p50_seconds double, p95_seconds double, p99_seconds double,
        over_minute bigint, over_hour bigint, over_week bigint""",
    "tracking_candidates": """
        tracking_id string, match_count bigint, latest_trace_id string, latest_request_time timestamp,
        link_mode string""",
    "tracking_candidates_stream": """
        tracking_id string, match_count bigint, latest_trace_id string, latest_request_time timestamp""",
    "tracking_fallback_accuracy": "size_band string, cases bigint, latest_hits bigint, preceding_hits bigint",
    "tracking_id_groups": "tracking_id string, group_id string, group_size bigint",
    "tracking_recent_duplicates": "submission_id bigint, recent_duplicate boolean, last_ingested_at timestamp",
    "tracking_source_audit": """
        in_column boolean, in_tags boolean, in_metadata boolean, trace_rows bigint, conflicting_rows bigint,
        hidden_from_ingest bigint, tracking_ids bigint""",
    "tracking_uniqueness_strict": "submission_id bigint, admitted boolean, blocked_since timestamp",
    "unmatched_backlog": "join_key string, queue_no int, feedback_id string, join_value string, ingested_at timestamp",
    "unmatched_diagnosis": "feedback_id string, cause string",
    "upsert_trace_index": "trace_id string, tracking_id string, request_time timestamp",
    "validate_submissions": "submission_id bigint, is_valid boolean, validation_errors array<string>",
    "validation_error_report": """
        source_app string, message string, failed_submissions bigint, failed_share double, affected_users bigint,
        first_seen timestamp, last_seen timestamp""",
    "windowed_link_candidates": "feedback_id string, candidate_no int, trace_id string, request_time timestamp",
}
