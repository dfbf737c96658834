"""Reports built from the JSON logs of the service and the linker. Non-JSON lines are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    percentile_approx,
    sha2,
    struct,
    unhex,
    variant_get,
    when,
)

from thumbtrace.functions.json_values import json_integer, json_string
from thumbtrace.functions.text import first_matching_label
from thumbtrace.functions.times import utc_date
from thumbtrace.operators.parsing import with_json
from thumbtrace.schemas import LINKER_STAGES
from thumbtrace.sources.inputs import repartition_for_parallelism


def parse_log_events(logs: DataFrame, **fields: Column) -> DataFrame:
    """Extract `event` and the given fields, dropping duplicate lines and lines missing `event` or the first field.

    Lines are deduplicated by hash after parsing and filtering, so long and irrelevant lines are never shuffled.
    """
    line = col("log_line")
    required_field = next(iter(fields))
    # Only parse lines that contain the field name, or a Unicode escape that could encode it.
    candidates = logs.filter(line.contains(required_field) | line.contains("\\u"))
    columns = [
        value.alias(name)
        for name, value in {"event": _json_string_field("event"), **fields}.items()
    ]
    # The generator blocks predicate pushdown, which would re-parse each line for every downstream filter condition.
    parsed = with_json(repartition_for_parallelism(candidates), "log_line").select(
        "logged_at",
        "process_name",
        unhex(sha2(line, 256)).alias("digest"),
        inline(array(struct(*columns))),
    )
    return parsed.dropna(subset=["event", required_field]).distinct().drop("digest")


def request_histories(logs: DataFrame) -> DataFrame:
    """Summarize the log events for each correlation id, including retries."""
    events = parse_log_events(
        logs,
        correlation_id=_json_string_field("correlation_id"),
        status_code=_json_integer_field("status_code"),
        latency_ms=_json_integer_field("latency_ms"),
    ).filter("correlation_id != ''")
    last_request = (
        "max(struct(logged_at, status_code)) FILTER (WHERE event = 'request')"
    )
    return events.groupBy("correlation_id").agg(
        expr("min(logged_at) AS first_seen"),
        expr("max(logged_at) AS last_seen"),
        expr("sort_array(collect_set(event)) AS event_names"),
        expr("count_if(event = 'request') AS attempts"),
        expr(f"try_cast(({last_request}).status_code AS INT) AS last_status"),
        expr(
            "coalesce(sum(latency_ms) FILTER (WHERE event = 'request'), 0) AS total_latency_ms"
        ),
    )


def request_latency(logs: DataFrame) -> DataFrame:
    """Compute exact request and error counts and approximate latency percentiles per date and path."""
    requests = parse_log_events(
        logs,
        latency_ms=_json_integer_field("latency_ms"),
        path=_json_string_field("path"),
        status_code=_json_integer_field("status_code"),
    ).filter("event = 'request' AND path IS NOT NULL")
    percentiles = (50, 95, 99)
    latencies = percentile_approx(
        "latency_ms", [percentile / 100 for percentile in percentiles]
    )
    return requests.groupBy(utc_date("logged_at").alias("log_date"), "path").agg(
        expr("count(*) AS requests"),
        expr("count_if(status_code = 429) AS throttled"),
        expr("count_if(status_code >= 500) AS server_errors"),
        *(
            latencies[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )


def linker_health(logs: DataFrame, trigger_seconds: int) -> DataFrame:
    """Report each logged micro-batch's outcome, whether it exceeded the trigger interval, and its slowest stage."""
    events = parse_log_events(
        logs,
        **{
            name: _json_integer_field(name)
            for name in ("batch_id", "elapsed_ms", *LINKER_STAGES)
        },
        success_line=when(
            _json_string_field("event") == "microbatch_success", col("log_line")
        ),
    ).filter("event IN ('microbatch_start', 'microbatch_failed', 'microbatch_success')")
    success = when(
        isnotnull("success_line"),
        struct("logged_at", "success_line", "elapsed_ms", *LINKER_STAGES),
    )
    batches = events.groupBy("process_name", "batch_id").agg(
        expr("count_if(event = 'microbatch_start') AS starts"),
        expr("count_if(event = 'microbatch_failed') AS failures"),
        F.max(success).alias("success"),
    )
    durations = {stage: col(f"success.{stage}") for stage in LINKER_STAGES}
    max_duration = greatest(*durations.values())
    outcome = (
        when(isnotnull("success"), "succeeded")
        .when(col("failures") > 0, "failed")
        .otherwise("unfinished")
    )
    return batches.select(
        "process_name",
        "batch_id",
        "starts",
        "failures",
        outcome.alias("outcome"),
        "success.elapsed_ms",
        expr(f"success.elapsed_ms > {trigger_seconds * 1000} AS overran"),
        first_matching_label(
            {stage: ms == max_duration for stage, ms in durations.items()}
        ).alias("slowest_stage"),
    )


def _json_string_field(name: str) -> Column:
    return json_string(variant_get("json", f"$.{name}", "variant"))


def _json_integer_field(name: str) -> Column:
    return json_integer(variant_get("json", f"$.{name}", "variant"))
