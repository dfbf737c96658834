"""DuckDB reference SQL for the queries in `audits`."""

from thumbtrace.queries.linking_sql import (
    MERGED_INDEX,
    NORMALIZED_ARCHIVE,
    NORMALIZED_TRACES,
    UNMATCHED,
    merged,
)
from thumbtrace.queries.shared_sql import (
    NOW,
    RESOLVED_TRACKING_ID,
    candidates_in,
    utc_date,
)
from thumbtrace.schemas import LINKER_STAGES

_CONTENT_COLUMNS = """
    schema_version, tracking_id, trace_id, site_id, user_id, pims_id, pims, feedback_boolean, feedback_score_1,
    feedback_score_2, feedback_comment_1, feedback_comment_2, source_app, service_name, consumer_id"""

UNDETECTED_RETRIES = f"""
    WITH gaps AS (
        SELECT *, epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER alike AS gap FROM feedback
        WINDOW alike AS (PARTITION BY {_CONTENT_COLUMNS} ORDER BY ingested_at, feedback_id)),
    runs AS (
        SELECT *, count(*) FILTER (gap IS NULL OR gap > 60000000) OVER so_far AS run_no FROM gaps
        WINDOW so_far AS (PARTITION BY {_CONTENT_COLUMNS} ORDER BY ingested_at, feedback_id))
    SELECT feedback_id, first_value(feedback_id) OVER run AS original_feedback_id,
           CAST(row_number() OVER run - 1 AS INTEGER) AS retry_no,
           (epoch_us(ingested_at) - epoch_us(first_value(ingested_at) OVER run)) / 1e6 AS delay_seconds
    FROM runs
    WINDOW run AS (PARTITION BY {_CONTENT_COLUMNS}, run_no ORDER BY ingested_at, feedback_id)
    QUALIFY retry_no > 0"""

INDEX_DRIFT = f"""
    WITH logged AS ({merged("FROM trace_index WHERE false")}),
    indexed AS (
        SELECT trace_id, count(*) AS copies, max(tracking_id) AS tracking_id, max(request_time) AS request_time
        FROM trace_index GROUP BY trace_id)
    SELECT coalesce(l.trace_id, i.trace_id) AS trace_id,
           CASE WHEN copies IS NULL THEN 'not_indexed'
                WHEN copies > 1 THEN 'repeated_in_index'
                WHEN l.trace_id IS NULL THEN 'not_in_traces'
                WHEN l.tracking_id IS DISTINCT FROM i.tracking_id THEN 'tracking_id_differs'
                WHEN l.request_time IS DISTINCT FROM i.request_time THEN 'request_time_differs' END AS finding,
           coalesce(copies, 0) AS index_rows
    FROM logged l FULL JOIN indexed i ON l.trace_id = i.trace_id
    WHERE finding IS NOT NULL"""


def _id_exists_in(table: str) -> str:
    return f"(trace_id IN (SELECT trace_id FROM {table}) OR tracking_id IN (SELECT tracking_id FROM {table}))"


_NORMALIZED_TRACKING_ID = "translate(trim(tracking_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNMATCHED_CAUSES = f"""
    WITH logged AS ({NORMALIZED_TRACES}), archived AS ({NORMALIZED_ARCHIVE}),
    spellings AS (SELECT {_NORMALIZED_TRACKING_ID} FROM (FROM trace_index UNION ALL FROM logged UNION ALL FROM archived))
    SELECT feedback_id,
           CASE WHEN {_id_exists_in("trace_index")}
                     THEN if(ingested_at >= {NOW} - INTERVAL 720 HOUR, 'awaiting_sweep', 'outside_lookback')
                WHEN {_id_exists_in("logged")} THEN 'awaiting_stream'
                WHEN {_id_exists_in("archived")} THEN 'only_in_archive'
                WHEN {_NORMALIZED_TRACKING_ID} IN (FROM spellings) THEN 'tracking_id_spelling'
                ELSE 'no_trace' END AS cause
    FROM ({UNMATCHED})"""

STALE_LINKS = f"""
    WITH indexed AS ({MERGED_INDEX}),
    examined AS (
        SELECT feedback_id, trace_id, link_target_trace_id, link_match_count, match_count, latest_trace_id,
               trace_id <> '' AND trace_id IN (SELECT trace_id FROM indexed) AS claim_known
        FROM feedback f LEFT JOIN ({candidates_in("indexed")}) USING (tracking_id)
        WHERE f.link_mode IN ('tracking_id_exact_match', 'tracking_id_recent_match'))
    SELECT feedback_id,
           CASE WHEN claim_known THEN 'claimed_trace_known'
                WHEN match_count IS NULL THEN 'no_candidates'
                WHEN link_target_trace_id IS DISTINCT FROM latest_trace_id THEN 'other_target'
                WHEN link_match_count <> match_count THEN 'other_count' END AS finding,
           if(claim_known, trace_id, latest_trace_id) AS current_target,
           if(claim_known, 1, coalesce(match_count, 0)) AS current_count
    FROM examined WHERE finding IS NOT NULL"""

TRACKING_SOURCES = f"""
    WITH places AS (
        SELECT tracking_id AS own, tags['tracking_id'] AS tag, trace_metadata['tracking_id'] AS meta,
               {RESOLVED_TRACKING_ID} AS resolved
        FROM traces)
    SELECT own IS NOT NULL AS in_column, tag IS NOT NULL AS in_tags, meta IS NOT NULL AS in_metadata,
           count(*) AS trace_rows,
           count(*) FILTER (own <> tag OR own <> meta OR tag <> meta) AS conflicting_rows,
           count(resolved) FILTER (tag IS NULL OR tag <> resolved) AS hidden_from_ingest,
           count(DISTINCT resolved) AS tracking_ids
    FROM places GROUP BY 1, 2, 3"""

_LAG_PERCENTILES = ", ".join(
    f"max(lag_seconds) FILTER (place = (total * {percentile} + 99) // 100) AS p{percentile}_seconds"
    for percentile in (50, 95, 99)
)
TRACE_LATENESS = f"""
    WITH first_rows AS (
        SELECT {utc_date("logged_at")} AS logged_date,
               (epoch_us(logged_at) - epoch_us(request_time)) / 1e6 AS lag_seconds
        FROM traces WHERE trace_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY logged_at, request_time NULLS LAST) = 1),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY logged_date ORDER BY lag_seconds) AS place,
               count(*) OVER (PARTITION BY logged_date) AS total
        FROM first_rows WHERE lag_seconds IS NOT NULL)
    SELECT logged_date, count(*) AS trace_count, {_LAG_PERCENTILES},
           count(*) FILTER (lag_seconds > 60) AS over_minute, count(*) FILTER (lag_seconds > 3600) AS over_hour,
           count(*) FILTER (lag_seconds > 168 * 3600) AS over_week
    FROM placed GROUP BY logged_date"""

FREQUENT_TRACKING_IDS = f"""
    WITH ids AS (SELECT {RESOLVED_TRACKING_ID} AS tracking_id FROM traces)
    SELECT tracking_id, count(*) AS approx_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
    FROM ids WHERE tracking_id IS NOT NULL GROUP BY tracking_id
    QUALIFY approx_rows * 500 >= total_rows"""

CONVERSATION_GROUPS = f"""
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT trace_id, tracking_id FROM (({NORMALIZED_TRACES}) UNION ALL FROM trace_index)
        WHERE trace_id <> '' AND tracking_id <> ''),
    edges AS MATERIALIZED (
        SELECT DISTINCT a.tracking_id AS here, b.tracking_id AS there FROM pairs a JOIN pairs b USING (trace_id)),
    reached AS (
        SELECT here AS tracking_id, here AS origin FROM edges GROUP BY here HAVING min(there) = here
        UNION
        SELECT there, origin FROM reached JOIN edges ON here = tracking_id WHERE origin < there)
    SELECT tracking_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY tracking_id"""


def _json_string_field(field: str) -> str:
    return f"if(json_type(doc, '$.{field}') = 'VARCHAR', doc ->> '$.{field}', NULL) AS {field}"


def _json_integer_field(field: str) -> str:
    return f"if(json_type(doc, '$.{field}') LIKE '%BIGINT', TRY_CAST(doc ->> '$.{field}' AS BIGINT), NULL) AS {field}"


LOG_EVENTS = f"""
    SELECT logged_at, process_name, log_line, {", ".join(map(_json_string_field, ("event", "correlation_id", "path")))},
           {", ".join(map(_json_integer_field, ("status_code", "latency_ms", "batch_id", "elapsed_ms", *LINKER_STAGES)))}
    FROM (SELECT DISTINCT *, if(json_valid(log_line), log_line, NULL) AS doc FROM service_logs)
    WHERE event IS NOT NULL"""

REQUEST_HISTORIES = f"""
    SELECT correlation_id, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
           list_sort(list(DISTINCT event)) AS event_names, count(*) FILTER (event = 'request') AS attempts,
           TRY_CAST(first(status_code ORDER BY logged_at DESC, status_code DESC NULLS LAST)
                    FILTER (event = 'request') AS INTEGER) AS last_status,
           CAST(coalesce(sum(latency_ms) FILTER (event = 'request'), 0) AS BIGINT) AS total_latency_ms
    FROM ({LOG_EVENTS}) WHERE correlation_id <> '' GROUP BY correlation_id"""

_SLOWEST_STAGE = " ".join(f"WHEN {stage} THEN '{stage}'" for stage in LINKER_STAGES)
LINKER_HEALTH = f"""
    WITH events AS (
        FROM ({LOG_EVENTS})
        WHERE event IN ('microbatch_start', 'microbatch_failed', 'microbatch_success') AND batch_id IS NOT NULL),
    batches AS (
        SELECT process_name, batch_id, count(*) FILTER (event = 'microbatch_start') AS starts,
               count(*) FILTER (event = 'microbatch_failed') AS failures
        FROM events GROUP BY process_name, batch_id),
    successes AS (
        FROM events WHERE event = 'microbatch_success'
        QUALIFY row_number() OVER (PARTITION BY process_name, batch_id ORDER BY logged_at DESC, log_line DESC) = 1)
    SELECT process_name, batch_id, starts, failures,
           CASE WHEN event IS NOT NULL THEN 'succeeded' WHEN failures > 0 THEN 'failed'
                ELSE 'unfinished' END AS outcome,
           elapsed_ms, elapsed_ms > 60000 AS overran,
           CASE greatest({", ".join(LINKER_STAGES)}) {_SLOWEST_STAGE} END AS slowest_stage
    FROM batches LEFT JOIN successes USING (process_name, batch_id)"""
