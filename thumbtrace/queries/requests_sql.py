"""DuckDB SQL equivalents of the queries in `requests`."""

from thumbtrace.queries.shared_sql import WHITE_SPACE, iso_micros

_NAME_FIELDS = "tracking_id trace_id site_id user_id pims_id pims source_app service_name consumer_id request_id".split()
_LENGTH_CHECKS = ", ".join(
    f"if(length({name}) > 255, '{name} exceeds max length 255', NULL)"
    for name in _NAME_FIELDS
)

_VALIDATED = rf"""
    SELECT *, list_filter([
        if(schema_version <> 'v1', 'schema_version must be one of [''v1'']', NULL),
        if(regexp_full_match(tracking_id, '[{WHITE_SPACE}\x1c-\x1f]*'), 'tracking_id is required', NULL),
        if(regexp_full_match(pims, '[{WHITE_SPACE}\x1c-\x1f]*'), 'pims is required', NULL),
        CASE WHEN sent_micros IS NULL OR NOT regexp_matches("timestamp", '(Z|[+-]\d\d:\d\d)$')
                  THEN 'timestamp must include timezone (ISO-8601 UTC)'
             WHEN NOT regexp_matches("timestamp", '(Z|[+-]00:00)$') THEN 'timestamp must be UTC (ISO-8601 with Z)' END,
        {_LENGTH_CHECKS},
        if(isnan(feedback_score_1) OR feedback_score_1 NOT BETWEEN 1 AND 5,
           'feedback_score_1 must be between 1 and 5', NULL),
        if(isnan(feedback_score_2) OR feedback_score_2 NOT BETWEEN 1 AND 5,
           'feedback_score_2 must be between 1 and 5', NULL),
        if(length(feedback_comment_1) > 2000, 'feedback_comment_1 exceeds max length', NULL),
        if(length(feedback_comment_2) > 2000, 'feedback_comment_2 exceeds max length', NULL)
    ], lambda message: message IS NOT NULL) AS validation_errors
    FROM (SELECT *, {iso_micros('"timestamp"')} AS sent_micros FROM submissions)"""

VALIDATION_ERRORS = f"""
    SELECT submission_id, len(validation_errors) = 0 AS is_valid, validation_errors FROM ({_VALIDATED})"""

ERRORS_BY_APPLICATION = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY source_app) AS sent FROM ({_VALIDATED})),
    broken AS (SELECT source_app, sent, user_id, received_at, unnest(validation_errors) AS message FROM counted)
    SELECT source_app, message, count(*) AS failed_submissions, count(*) / sent AS failed_share,
           count(DISTINCT nullif(user_id, '')) AS affected_users,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM broken GROUP BY source_app, message, sent"""

_WITH_QUOTA_KEYS = f"""
    SELECT submission_id, received_at, epoch_us(received_at) AS micros,
           'ip:' || coalesce(client_ip, 'unknown') AS ip_key,
           CASE WHEN lower(auth_header[:7]) = 'bearer ' THEN 'token:' || sha256(nullif(
               regexp_replace(auth_header[8:], '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'), '')) END AS token_key,
           'user:' || nullif(user_id, '') AS user_key
    FROM submissions"""


def _quota_tier(tier: str, limit: int, source: str) -> str:
    """Build the CTEs ending in `<tier>_refused`, recursing over each key's requests and tracking recent admissions."""
    limit_reached = (
        f"len(w.admissions) = {limit} AND w.admissions[1] >= q.micros - 60000000"
    )
    return f"""
    {tier}_queue AS MATERIALIZED (
        SELECT submission_id, micros, {tier}_key AS quota_key,
               row_number() OVER (PARTITION BY {tier}_key ORDER BY micros, submission_id) AS turn
        FROM {source} WHERE {tier}_key IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY {tier}_key) > {limit}),
    {tier}_walk AS (
        SELECT quota_key, turn, submission_id, [micros] AS admissions, 0 AS retry_after FROM {tier}_queue WHERE turn = 1
        UNION ALL
        SELECT q.quota_key, q.turn, q.submission_id,
               if({limit_reached}, w.admissions, list_append(w.admissions, q.micros)[-{limit}:]),
               if({limit_reached}, CAST((w.admissions[1] + 60000000 - q.micros) // 1000000 + 1 AS INTEGER), 0)
        FROM {tier}_walk w JOIN {tier}_queue q ON q.quota_key = w.quota_key AND q.turn = w.turn + 1),
    {tier}_refused AS MATERIALIZED (
        SELECT submission_id, '{tier}' AS refused_by, retry_after FROM {tier}_walk WHERE retry_after > 0)"""


def single_quota(tier: str, limit: int) -> str:
    """Build a query for one tier's rate limit decisions on submissions with a non-null key for that tier."""
    return f"""
    WITH RECURSIVE keyed AS ({_WITH_QUOTA_KEYS}), {_quota_tier(tier, limit, "keyed")}
    SELECT submission_id, {tier}_key AS quota_key, refused_by IS NULL AS admitted,
           coalesce(retry_after, 0) AS retry_after
    FROM keyed LEFT JOIN {tier}_refused USING (submission_id) WHERE {tier}_key IS NOT NULL"""


IP_QUOTA = single_quota("ip", 300)

_PASSED_IP_QUOTA = "keyed ANTI JOIN ip_refused USING (submission_id)"
TIERED_QUOTAS = f"""
    WITH RECURSIVE keyed AS ({_WITH_QUOTA_KEYS}),
    {_quota_tier("ip", 300, "keyed")},
    {_quota_tier("token", 120, _PASSED_IP_QUOTA)},
    {_quota_tier("user", 60, f"{_PASSED_IP_QUOTA} ANTI JOIN token_refused USING (submission_id)")},
    refused AS (FROM ip_refused UNION ALL FROM token_refused UNION ALL FROM user_refused)
    SELECT submission_id, refused_by, coalesce(retry_after, 0) AS retry_after
    FROM keyed LEFT JOIN refused USING (submission_id)"""

PEAK_LOAD = f"""
    WITH claims AS (
        SELECT received_at, micros, unnest([ip_key, token_key, user_key]) AS quota_key,
               unnest([300, 120, 60]) AS allowed
        FROM ({_WITH_QUOTA_KEYS})),
    loads AS (
        SELECT *, count(*) OVER (PARTITION BY quota_key ORDER BY micros RANGE 60000000 PRECEDING) AS in_window
        FROM claims WHERE quota_key IS NOT NULL)
    SELECT quota_key, count(*) AS requests, max(in_window) AS peak_requests,
           first(received_at ORDER BY in_window DESC, received_at) AS peak_at, max(in_window) > allowed AS over_limit
    FROM loads GROUP BY quota_key, allowed"""

FORMAT_ISSUES = r"""
    SELECT submission_id,
           if(trace_id <> '' AND NOT regexp_full_match(trace_id, 'trace-[0-9]+\n?'), 'trace_id_format_invalid', NULL)
               AS trace_issue,
           if(regexp_matches(tracking_id, '^track-[0-9]'), NULL, 'tracking_id_format_invalid') AS tracking_issue
    FROM submissions"""

TRACE_AGES = """
    SELECT submission_id, trace_time, (epoch_us(received_at) - epoch_us(trace_time)) / 1e6 AS age_seconds,
           CASE WHEN trace_time IS NULL THEN 'trace_id_not_found' WHEN age_seconds > 3600 THEN 'trace_id_too_old' END
               AS issue
    FROM submissions
    LEFT JOIN (SELECT trace_id, max(request_time) AS trace_time FROM traces GROUP BY 1) USING (trace_id)
    WHERE trace_id <> ''"""

RECENT_DUPLICATES = """
    SELECT s.submission_id, count(f.ingested_at) > 0 AS recent_duplicate, max(f.ingested_at) AS last_ingested_at
    FROM submissions s LEFT JOIN feedback f
      ON f.tracking_id = s.tracking_id AND f.pims = s.pims AND (coalesce(s.user_id, '') = '' OR f.user_id = s.user_id)
     AND epoch_us(s.received_at) - epoch_us(f.ingested_at) BETWEEN 0 AND 3600000000
    GROUP BY s.submission_id"""

_ID_ISSUES = f"""
    SELECT submission_id,
           list_filter([trace_issue, issue], lambda found: found IS NOT NULL) AS trace_issues,
           list_filter([tracking_issue, if(recent_duplicate, 'tracking_id_recent_duplicate', NULL)],
                       lambda found: found IS NOT NULL) AS tracking_issues
    FROM ({VALIDATION_ERRORS}) JOIN ({FORMAT_ISSUES}) USING (submission_id)
    JOIN ({RECENT_DUPLICATES}) USING (submission_id) LEFT JOIN ({TRACE_AGES}) USING (submission_id)
    WHERE is_valid"""

POLICY_DECISIONS = f"""
    SELECT submission_id, if(len(trace_issues) > 0, 'trace_id_policy_failed', NULL) AS error,
           trace_issues AS details, if(len(trace_issues) > 0, [], tracking_issues) AS warnings
    FROM ({_ID_ISSUES})"""

POLICY_MODE_EFFECTS = f"""
    WITH by_trace_mode AS (SELECT *, unnest(['off', 'warn', 'strict']) AS trace_policy FROM ({_ID_ISSUES})),
    by_both_modes AS (SELECT *, unnest(['off', 'warn', 'strict']) AS tracking_policy FROM by_trace_mode),
    acted AS (
        SELECT trace_policy, tracking_policy, if(len(trace_issues) > 0, trace_policy, 'off') AS on_trace,
               if(on_trace <> 'strict' AND len(tracking_issues) > 0, tracking_policy, 'off') AS on_tracking
        FROM by_both_modes)
    SELECT trace_policy, tracking_policy,
           count(*) FILTER (on_trace = 'strict') AS trace_rejected,
           count(*) FILTER (on_trace = 'warn') AS trace_warned,
           count(*) FILTER (on_tracking = 'strict') AS tracking_rejected,
           count(*) FILTER (on_tracking = 'warn') AS tracking_warned,
           count(*) FILTER ('strict' NOT IN (on_trace, on_tracking)) AS passed
    FROM acted GROUP BY trace_policy, tracking_policy"""
