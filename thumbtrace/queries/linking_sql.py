"""DuckDB reference SQL for the queries in `linking`."""

from thumbtrace.queries.shared_sql import (
    LINK_COLUMNS,
    NOW,
    RESOLVED_TRACKING_ID,
    candidates_in,
    iso_micros,
)

_TRACES_WITH_BATCH_NO = f"""
    SELECT trace_id, {RESOLVED_TRACKING_ID} AS tracking_id, request_time, batch_no
    FROM traces WHERE trace_id IS NOT NULL"""

UNMATCHED = "SELECT feedback_id, ingested_at, trace_id, tracking_id FROM feedback WHERE link_mode = 'no_match'"

NORMALIZED_TRACES = (
    f"SELECT trace_id, tracking_id, request_time FROM ({_TRACES_WITH_BATCH_NO})"
)

NORMALIZED_ARCHIVE = f"""
    SELECT trace_id, trace_metadata['tracking_id'] AS tracking_id,
           make_timestamptz({iso_micros("request_time")}) AS request_time
    FROM trace_archive WHERE trace_id IS NOT NULL"""


def merged(base_query: str = "FROM trace_index", batch_filter: str = "true") -> str:
    """Build SQL that merges the filtered trace batches with `base_query`, keeping the latest row per trace id."""
    return f"""
    SELECT trace_id, tracking_id, request_time
    FROM (({base_query}) UNION ALL BY NAME ({_TRACES_WITH_BATCH_NO} AND {batch_filter}))
    QUALIFY row_number() OVER (
        PARTITION BY trace_id
        ORDER BY batch_no DESC NULLS LAST, request_time DESC NULLS LAST, tracking_id DESC NULLS LAST) = 1"""


def trace_batch(batch_no: str) -> str:
    """Build SQL that selects one trace batch, deduplicated by trace id."""
    return merged("FROM trace_index WHERE false", f"batch_no = {batch_no}")


def backlog(unmatched: str, join_key: str, lookback_hours: int, max_rows: int) -> str:
    """Build SQL that selects the oldest unmatched rows in the lookback window that have a non-null join key."""
    return f"""(
        SELECT * FROM {unmatched} WHERE {join_key} IS NOT NULL AND ingested_at >= {NOW} - INTERVAL {lookback_hours} HOUR
        ORDER BY ingested_at, feedback_id LIMIT {max_rows})"""


def trace_links(unmatched: str, traces: str, reason: str) -> str:
    """Build SQL that links unmatched rows whose trace id is in `traces`."""
    return f"""
    SELECT feedback_id, 'trace_id_match' AS link_mode, trace_id AS link_target_trace_id, 1 AS link_match_count,
           '{reason}' AS link_reason
    FROM {unmatched} WHERE trace_id IN (SELECT trace_id FROM {traces})"""


def tracking_links(unmatched: str, index: str, traces: str, reason: str) -> str:
    """Build SQL that links unmatched rows whose tracking id is in `traces`, counting candidates over `index`."""
    return f"""
    SELECT feedback_id, link_mode, latest_trace_id AS link_target_trace_id,
           CAST(match_count AS INTEGER) AS link_match_count, '{reason}' AS link_reason
    FROM {unmatched} JOIN ({candidates_in(index)}) USING (tracking_id)
    WHERE tracking_id IN (SELECT tracking_id FROM {traces})"""


def all_links(new_links: str) -> str:
    """Build SQL that selects every feedback row's link, with `new_links` overriding the stored values."""
    return f"""
    SELECT feedback_id, {LINK_COLUMNS} FROM {new_links}
    UNION ALL SELECT feedback_id, {LINK_COLUMNS} FROM feedback ANTI JOIN {new_links} USING (feedback_id)"""


MERGED_INDEX = merged()

TRACKING_CANDIDATES = candidates_in("trace_index")

_TAGGED = (
    "(SELECT trace_id, tags['tracking_id'] AS tracking_id, request_time FROM traces)"
)
SUBMISSION_LINKS = f"""
    WITH found AS (
        SELECT s.submission_id, s.tracking_id, s.trace_id, c.link_mode, c.match_count, c.latest_trace_id,
               CASE WHEN s.trace_id <> '' AND s.trace_id IN (SELECT trace_id FROM traces) THEN 'trace_id_verified'
                    WHEN s.tracking_id = '' THEN 'missing_tracking_id'
                    WHEN c.latest_trace_id <> '' THEN 'tracking_id_match'
                    ELSE 'no_match' END AS link_reason
        FROM submissions s LEFT JOIN ({candidates_in(_TAGGED)}) c USING (tracking_id))
    SELECT submission_id,
           CASE link_reason WHEN 'trace_id_verified' THEN 'trace_id_match' WHEN 'tracking_id_match' THEN link_mode
                ELSE 'no_match' END AS link_mode,
           CASE link_reason WHEN 'trace_id_verified' THEN trace_id WHEN 'tracking_id_match' THEN latest_trace_id
                END AS link_target_trace_id,
           CAST(NULL AS INTEGER) AS link_window_seconds,
           CASE link_reason WHEN 'trace_id_verified' THEN 1 WHEN 'tracking_id_match' THEN CAST(match_count AS INTEGER)
                ELSE 0 END AS link_match_count,
           link_reason
    FROM found"""

LINKS_TO_DELIVERED_TRACES = trace_links(f"({UNMATCHED})", "traces", "trace_id_verified")

LINKS_TO_DELIVERED_CONVERSATIONS = f"""
    WITH indexed AS ({MERGED_INDEX}), newest AS ({trace_batch("(SELECT max(batch_no) FROM traces)")})
    {tracking_links(f"({UNMATCHED})", "indexed", "newest", "tracking_id_match")}"""

BACKLOG_QUEUES = " UNION ALL ".join(
    f"""
    SELECT '{join_key}' AS join_key, CAST(row_number() OVER (ORDER BY ingested_at, feedback_id) AS INTEGER) AS queue_no,
           feedback_id, {join_key} AS join_value, ingested_at
    FROM {backlog(f"({UNMATCHED})", join_key, 168, 100_000)}"""
    for join_key in ("trace_id", "tracking_id")
)

_BY_TRACE = "trace_id_verified_reconciled"
_BY_TRACKING = "tracking_id_match_reconciled"

LINKS_AFTER_SWEEP = f"""
    WITH waiting AS ({UNMATCHED}),
    by_trace AS ({trace_links(backlog("waiting", "trace_id", 720, 1_000_000), "trace_index", _BY_TRACE)}),
    still_waiting AS (FROM waiting ANTI JOIN by_trace USING (feedback_id)),
    second_backlog AS {backlog("still_waiting", "tracking_id", 720, 1_000_000)},
    swept AS (FROM by_trace UNION ALL {tracking_links("second_backlog", "trace_index", "trace_index", _BY_TRACKING)})
    {all_links("swept")}"""

LINKS_TO_REBUILT_INDEX = f"""
    WITH waiting AS ({UNMATCHED}), rebuilt AS ({merged(NORMALIZED_ARCHIVE)}),
    by_trace AS ({trace_links("waiting", "rebuilt", _BY_TRACE)}),
    still_waiting AS (FROM waiting ANTI JOIN by_trace USING (feedback_id))
    FROM by_trace UNION ALL {tracking_links("still_waiting", "rebuilt", "rebuilt", _BY_TRACKING)}"""

RECENT_TRACES = """
    SELECT f.feedback_id,
           CAST(row_number() OVER (PARTITION BY f.feedback_id ORDER BY i.request_time DESC, i.trace_id DESC) AS INTEGER)
               AS candidate_no,
           i.trace_id, i.request_time
    FROM feedback f JOIN (SELECT DISTINCT * FROM trace_index) i
      ON i.tracking_id = f.tracking_id AND epoch_us(f.ingested_at) - epoch_us(i.request_time) BETWEEN 0 AND 3600000000
    QUALIFY candidate_no <= 5"""
