"""DuckDB reference SQL for the queries in `housekeeping`."""

from thumbtrace.queries.shared_sql import MODEL_CALLS, NOW, utc_date
from thumbtrace.schemas import FEEDBACK_SCHEMA, TRACE_INDEX_SCHEMA

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {column_no} AS column_no, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type,
           count(*) AS row_count, count(*) - count("{field.name}") AS null_count
    FROM {table}"""
    for table, schema in (
        ("feedback", FEEDBACK_SCHEMA),
        ("trace_index", TRACE_INDEX_SCHEMA),
    )
    for column_no, field in enumerate(schema, start=1)
)

WITHIN_RETENTION = (
    f"SELECT * FROM feedback WHERE ingested_at >= {NOW} - INTERVAL 720 HOUR"
)

PAST_RETENTION = f"""
    SELECT feedback_id, ingested_at, tracking_id, user_id, pims
    FROM feedback WHERE ingested_at < {NOW} - INTERVAL 720 HOUR"""

WITHOUT_KIOSK_DEFAULTS = """
    SELECT * FROM feedback WHERE (user_id = 'user-kiosk' AND tracking_id = 'track-000000000000') IS NOT TRUE"""

_PURGE_REQUESTS = """(
    SELECT *, retention_days IS NULL AND concat(tracking_id, user_id, pims) = '' AS refused FROM purge_requests)"""

_PURGE_MATCH_CONDITION = f"""
    NOT r.refused
    AND (r.retention_days IS NULL
         OR epoch_us(f.ingested_at) < epoch_us({NOW}) - CAST(r.retention_days AS HUGEINT) * 86400000000)
    AND (coalesce(r.tracking_id, '') = '' OR r.tracking_id = f.tracking_id)
    AND (coalesce(r.user_id, '') = '' OR r.user_id = f.user_id)
    AND (coalesce(r.pims, '') = '' OR r.pims = f.pims)"""

DELETIONS = f"""
    SELECT f.feedback_id, f.ingested_at, first(r.purge_id ORDER BY r.requested_at, r.purge_id) AS purge_id
    FROM feedback f JOIN {_PURGE_REQUESTS} r ON NOT r.dry_run AND {_PURGE_MATCH_CONDITION}
    GROUP BY f.feedback_id, f.ingested_at"""

MATCHES_PER_REQUEST = f"""
    SELECT r.purge_id, r.refused, count(f.feedback_id) AS matched_rows,
           min(f.ingested_at) AS oldest_ingested_at, max(f.ingested_at) AS newest_ingested_at
    FROM {_PURGE_REQUESTS} r LEFT JOIN feedback f ON {_PURGE_MATCH_CONDITION}
    GROUP BY r.purge_id, r.refused"""

ORPHANED_INDEX_ROWS = f"""
    WITH erased AS (
        SELECT tracking_id, count(*) AS deleted_feedback
        FROM feedback LEFT JOIN ({DELETIONS}) USING (feedback_id)
        GROUP BY tracking_id HAVING count(purge_id) = count(*))
    SELECT tracking_id, trace_id, count(*) AS index_rows, deleted_feedback
    FROM trace_index JOIN erased USING (tracking_id) GROUP BY ALL"""

RATED_CALLS = f"""
    SELECT feedback_id, ingested_at, pims, link_mode, feedback_boolean, feedback_score_1, feedback_score_2, c.*
    FROM feedback f JOIN ({MODEL_CALLS}) c ON c.trace_id = f.link_target_trace_id
    WHERE link_mode <> 'no_match'"""

ROWS_PER_INGEST_DATE = f"""
    SELECT {utc_date("ingested_at")} AS ingest_date, count(*) AS feedback_rows,
           count(*) FILTER (link_mode = 'no_match') AS unmatched_rows,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM feedback GROUP BY 1"""
