"""DuckDB reference SQL for the queries in `insights` that have exact results."""

from thumbtrace.queries.shared_sql import MODEL_CALLS, utc_date

MODEL_SCORES = f"""
    SELECT model, prompt_version, count(DISTINCT c.trace_id) AS trace_count,
           count(DISTINCT f.link_target_trace_id) AS rated_traces, count(f.feedback_id) AS feedback_rows,
           avg(CAST(feedback_boolean AS INTEGER)) AS positive_rate,
           avg(feedback_score_1) FILTER (feedback_score_1 BETWEEN 1 AND 5) AS mean_score_1,
           avg(feedback_score_2) FILTER (feedback_score_2 BETWEEN 1 AND 5) AS mean_score_2
    FROM ({MODEL_CALLS}) c LEFT JOIN feedback f ON f.link_target_trace_id = c.trace_id AND f.link_mode <> 'no_match'
    GROUP BY model, prompt_version"""

SATISFACTION_ROLLUP = """
    WITH last_words AS (
        FROM feedback
        QUALIFY coalesce(user_id, '') = '' OR coalesce(link_target_trace_id, '') = '' OR row_number() OVER (
            PARTITION BY pims, user_id, link_target_trace_id ORDER BY ingested_at DESC, feedback_id DESC) = 1)
    SELECT CASE grouping(pims, site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'system' ELSE 'all' END AS grain, pims, site_id,
           count(*) AS opinions, count(*) FILTER (feedback_boolean) AS thumbs_up,
           count(*) FILTER (NOT feedback_boolean) AS thumbs_down,
           avg(feedback_score_1) FILTER (feedback_score_1 BETWEEN 1 AND 5) AS mean_score_1
    FROM last_words GROUP BY ROLLUP (pims, site_id)"""

DAILY_COVERAGE = f"""
    WITH marked AS (
        SELECT *, link_mode IN ('trace_id_match', 'tracking_id_exact_match', 'tracking_id_recent_match') AS is_linked
        FROM feedback),
    dates AS (
        SELECT {utc_date("ingested_at")} AS ingest_date, pims, count(*) AS feedback_rows,
               count(*) FILTER (link_mode = 'trace_id_match') AS by_trace_id,
               count(*) FILTER (link_mode = 'tracking_id_exact_match') AS by_tracking_exact,
               count(*) FILTER (link_mode = 'tracking_id_recent_match') AS by_tracking_recent,
               count(*) FILTER (link_mode = 'no_match') AS unmatched,
               count(*) FILTER (is_linked AND ends_with(link_reason, '_reconciled')) AS reconciled,
               count(*) FILTER (is_linked) AS linked
        FROM marked GROUP BY 1, 2)
    SELECT * EXCLUDE (linked), linked / feedback_rows AS link_rate,
           sum(linked) OVER last_week / sum(feedback_rows) OVER last_week AS link_rate_7d
    FROM dates WINDOW last_week AS (PARTITION BY pims ORDER BY ingest_date RANGE INTERVAL 6 DAY PRECEDING)"""

_PICK = "first(i.trace_id ORDER BY i.request_time DESC NULLS LAST, i.trace_id DESC)"
FALLBACK_ACCURACY = f"""
    WITH picks AS (
        SELECT f.trace_id, count(DISTINCT i.trace_id) AS candidates, {_PICK} AS latest,
               {_PICK} FILTER (i.request_time <= f.ingested_at) AS latest_before
        FROM feedback f JOIN trace_index i USING (tracking_id)
        GROUP BY f.feedback_id, f.trace_id HAVING bool_or(i.trace_id = f.trace_id))
    SELECT CASE WHEN candidates = 1 THEN '1' WHEN candidates <= 5 THEN '2-5' WHEN candidates <= 20 THEN '6-20'
                ELSE '21+' END AS size_band,
           count(*) AS cases, count(*) FILTER (latest = trace_id) AS latest_hits,
           count(*) FILTER (latest_before = trace_id) AS preceding_hits
    FROM picks GROUP BY 1"""
