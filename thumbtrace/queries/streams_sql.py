"""DuckDB SQL equivalents of the queries in `streams` whose results do not depend on micro-batch boundaries."""

from thumbtrace.queries.linking_sql import merged
from thumbtrace.queries.requests_sql import single_quota
from thumbtrace.queries.shared_sql import candidates_in

USER_QUOTA = f"""
    SELECT submission_id, quota_key[length('user:') + 1:] AS user_id, admitted, retry_after
    FROM ({single_quota("user", 60)})"""

CURRENT_CANDIDATES = f"""
    WITH current_traces AS ({merged("FROM trace_index WHERE false")})
    SELECT * EXCLUDE (link_mode) FROM ({candidates_in("current_traces")})"""

CONFIRMED_CLAIMS = """
    SELECT submission_id, trace_id, trace_logged_at,
           greatest(epoch_us(trace_logged_at) - epoch_us(received_at), 0) / 1e6 AS wait_seconds
    FROM submissions JOIN (SELECT trace_id, min(logged_at) AS trace_logged_at FROM traces GROUP BY 1) USING (trace_id)
    WHERE trace_id <> ''"""
