"""SQL fragments shared by multiple queries."""

NOW = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

RESOLVED_TRACKING_ID = (
    "coalesce(tracking_id, tags['tracking_id'], trace_metadata['tracking_id'])"
)

LATEST_FIRST = "request_time DESC NULLS LAST, trace_id DESC NULLS LAST"

LINK_COLUMNS = "link_mode, link_target_trace_id, link_match_count, link_reason"

# Characters with the Unicode White_Space property, for use in a regex character class.
WHITE_SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def utc_date(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def iso_micros(text: str) -> str:
    """Build an expression that parses an ISO 8601 timestamp to epoch microseconds, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?"
    return rf"""
        CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' THEN
            epoch_us(TRY_CAST(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP))
            - CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$')
                   THEN if({text}[-6] = '-', -1, 1) * 60000000
                        * (TRY_CAST({text}[-5:-4] AS BIGINT) * 60 + TRY_CAST({text}[-2:] AS BIGINT))
                   ELSE 0 END
        END"""


def candidates_in(index: str) -> str:
    """Build a query for the row count, latest trace and resulting link mode of each tracking ID in an index."""
    return f"""
        SELECT tracking_id, count(*) AS match_count,
               first(trace_id ORDER BY {LATEST_FIRST}) AS latest_trace_id, max(request_time) AS latest_request_time,
               if(count(*) = 1, 'tracking_id_exact_match', 'tracking_id_recent_match') AS link_mode
        FROM {index} WHERE tracking_id IS NOT NULL GROUP BY tracking_id"""


MODEL_CALLS = """
    SELECT trace_id, tags['model'] AS model, tags['prompt_version'] AS prompt_version,
           request_time, trace_state, execution_duration_ms
    FROM traces WHERE trace_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trace_id
        ORDER BY logged_at DESC, request_time DESC NULLS LAST, trace_state DESC NULLS LAST,
                 execution_duration_ms DESC NULLS LAST, model DESC NULLS LAST, prompt_version DESC NULLS LAST) = 1"""
