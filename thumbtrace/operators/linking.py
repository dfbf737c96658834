"""Link feedback to a trace by its trace ID, falling back to the latest trace in its conversation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, struct, when

from thumbtrace import schemas
from thumbtrace.functions.text import is_non_empty
from thumbtrace.operators.joins import skew_safe_join, with_key_exists
from thumbtrace.operators.traces import TraceLookups, tracking_candidates
from thumbtrace.schemas import FEEDBACK_KEY_COLUMNS, LINK_FIELDS, NO_MATCH

# Maximum value of the 32-bit `link_match_count` column.
MAX_MATCH_COUNT = 2**31 - 1


def tracking_link_mode(match_count: Column) -> Column:
    """Return `EXACT_MATCH` if the tracking ID matches a single trace, or `RECENT_MATCH` for the latest of several."""
    return when(match_count == 1, schemas.EXACT_MATCH).otherwise(schemas.RECENT_MATCH)


def trace_link(reconciled: bool = False) -> Column:
    """Build the link struct for a row matched by its own `trace_id`."""
    reason = _link_reason(schemas.TRACE_ID_VERIFIED, reconciled)
    return _link(lit(schemas.TRACE_ID_MATCH), col("trace_id"), lit(1), reason)


def tracking_link(reconciled: bool = False) -> Column:
    """Build the link struct for a row already joined to its tracking candidates."""
    match_count = col("match_count")
    reason = _link_reason(schemas.TRACKING_ID_MATCH, reconciled)
    return _link(
        tracking_link_mode(match_count),
        col("latest_trace_id"),
        clamp_match_count(match_count),
        reason,
    )


def clamp_match_count(match_count: Column) -> Column:
    """Clamp the count to fit the table's 32-bit column. A default tracking ID can match more traces than that."""
    return least(match_count, lit(MAX_MATCH_COUNT)).cast("int")


def count_clamped() -> Column:
    """Return the `clamped_counts` job metric: the number of links whose match count is only a lower bound."""
    return expr(f"count_if(link_match_count = {MAX_MATCH_COUNT}) AS clamped_counts")


def with_trace_known(rows: DataFrame, traces: DataFrame) -> DataFrame:
    """Add `trace_known`, indicating whether the row's `trace_id` exists in `traces`."""
    return with_key_exists(rows, traces.select("trace_id").distinct(), "trace_known")


def link_at_ingest(submissions: DataFrame, traces: TraceLookups | None) -> DataFrame:
    """Add the four link columns to each submission."""
    if traces is None:
        link = _no_link(lit(schemas.NO_TRACE_TABLE))
        return submissions.withColumn("link", link).select(
            *submissions.columns, "link.*"
        )

    joined = with_key_exists(
        submissions, traces.times.select("trace_id"), "trace_known"
    )
    joined = skew_safe_join(joined, traces.candidates, "tracking_id")
    link = (
        when(col("trace_known"), trace_link())
        .when(~is_non_empty("tracking_id"), _no_link(lit(schemas.MISSING_TRACKING_ID)))
        .when(is_non_empty("latest_trace_id"), tracking_link())
        .otherwise(_no_link(lit(NO_MATCH)))
    )
    return joined.withColumn("link", link).select(*submissions.columns, "link.*")


def unmatched(feedback: DataFrame) -> DataFrame:
    """Return the key columns, `trace_id` and `tracking_id` of unlinked feedback rows."""
    return feedback.filter(f"link_mode = '{NO_MATCH}'").select(
        *FEEDBACK_KEY_COLUMNS, "trace_id", "tracking_id"
    )


def find_links_by_trace_id(unlinked: DataFrame, traces: DataFrame) -> DataFrame:
    """Return a link update for each unlinked row whose `trace_id` exists in `traces`."""
    return _to_link_updates(
        with_trace_known(unlinked, traces).filter("trace_known"), trace_link()
    )


def find_links_by_tracking_id(unlinked: DataFrame, index: DataFrame) -> DataFrame:
    """Return a link update for each unlinked row whose `tracking_id` exists in the given index rows."""
    return _to_link_updates(
        skew_safe_join(
            unlinked, tracking_candidates(index), "tracking_id", how="inner"
        ),
        tracking_link(),
    )


def link_merge_expressions() -> list[str]:
    """Return one SQL expression per feedback column to apply a joined `new` link. Existing links are preserved."""
    update_condition = f"link_mode = '{NO_MATCH}' AND new IS NOT NULL"
    column_names = schemas.FEEDBACK_SCHEMA.names
    return [
        (
            f"if({update_condition}, new.{name}, {name}) AS {name}"
            if name in LINK_FIELDS
            else name
        )
        for name in column_names
    ]


def _link_reason(reason: str, reconciled: bool) -> Column:
    return lit(reason + schemas.RECONCILED_SUFFIX if reconciled else reason)


def _link(*values: Column) -> Column:
    return struct(
        *(value.alias(name) for name, value in zip(LINK_FIELDS, values, strict=True))
    )


def _no_link(reason: Column) -> Column:
    return _link(lit(NO_MATCH), lit(None).cast("string"), lit(0), reason)


def _to_link_updates(matched: DataFrame, link: Column) -> DataFrame:
    return matched.withColumn("link", link).select(*FEEDBACK_KEY_COLUMNS, "link.*")
