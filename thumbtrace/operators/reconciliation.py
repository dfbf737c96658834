"""Link feedback that was stored before its trace was available.

These operators work on pending rows that hold their new link in the struct column `link`. It is null until a pass
sets it, and later passes never overwrite it.
"""

from datetime import datetime
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    when,
)

from thumbtrace.functions.times import HOUR, time_before
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.linking import trace_link, tracking_link, with_trace_known
from thumbtrace.operators.ranking import earliest_n_predicate, with_row_number
from thumbtrace.operators.traces import tracking_candidates
from thumbtrace.schemas import FEEDBACK_KEY_COLUMNS, LINK_FIELDS, schema
from thumbtrace.sources.scratch import Scratch

# The join keys that reconciliation tries, in order.
JOIN_KEYS = ("trace_id", "tracking_id")


def lookback_start(lookback_hours: int | None, now: datetime) -> Column | None:
    """Return the timestamp `lookback_hours` before `now`, or None if the lookback is unbounded."""
    return None if lookback_hours is None else time_before(now, lookback_hours * HOUR)


def is_recent(lookback_hours: int | None, now: datetime) -> Column:
    """Return whether a row was ingested at or after the start of the lookback window."""
    return (
        lit(True)
        if lookback_hours is None
        else col("ingested_at") >= lookback_start(lookback_hours, now)
    )


def init_link_state(pending: DataFrame) -> DataFrame:
    """Add a null `link` column to prepare pending rows for their first pass."""
    return pending.withColumn("link", lit(None).cast(schema(**LINK_FIELDS)))


def set_link_if_absent(df: DataFrame, link: Column, condition: Column) -> DataFrame:
    """Set `link` on unlinked rows that meet the condition."""
    return df.withColumn("link", coalesce("link", when(condition, link)))


def select_new_links(df: DataFrame) -> DataFrame:
    """Select the key and the four link columns of each newly linked row."""
    return df.filter("link IS NOT NULL").select(*FEEDBACK_KEY_COLUMNS, "link.*")


def backlog_cap_predicate(
    df: DataFrame,
    join_key: str,
    eligible: Column,
    max_rows: int | None,
    scratch: Scratch,
    row_count_bound: int | None = None,
) -> Column:
    """Return a predicate that selects the `max_rows` oldest eligible, unlinked rows with a non-null `join_key`.

    The cap applies before matching, so rows that never match still count toward it. `row_count_bound`, an upper bound
    on the number of rows, avoids counting them if it is within the cap.
    """
    is_queued = eligible & isnull("link") & isnotnull(join_key)
    if max_rows is None:
        return is_queued
    return is_queued & earliest_n_predicate(
        df.filter(is_queued), *FEEDBACK_KEY_COLUMNS, max_rows, scratch, row_count_bound
    )


def reconcile(df: DataFrame, join_key: str, in_backlog: Column) -> DataFrame:
    """Run one reconciliation pass over rows already looked up in the index by `join_key`."""
    if join_key == "trace_id":
        return set_link_if_absent(
            df, trace_link(reconciled=True), in_backlog & col("trace_known")
        )
    return set_link_if_absent(
        df, tracking_link(reconciled=True), in_backlog & isnotnull("match_count")
    )


def get_backlog_queues(
    recent_pending: DataFrame, max_rows: int, scratch: Scratch
) -> DataFrame:
    """Return the recent pending rows that each reconciliation pass would process now, numbered oldest first."""
    df, row_count = scratch.keep_counted(init_link_state(recent_pending))
    trace_queue, tracking_queue = (
        df.filter(
            backlog_cap_predicate(df, key, lit(True), max_rows, scratch, row_count)
        ).select(
            lit(key).alias("join_key"),
            col(key).alias("join_value"),
            *FEEDBACK_KEY_COLUMNS,
        )
        for key in JOIN_KEYS
    )
    # Each queue is already capped at `max_rows` rows, so a single task can number it.
    queue_no = row_number().over(
        Window.partitionBy("join_key").orderBy(*FEEDBACK_KEY_COLUMNS)
    )
    return trace_queue.union(tracking_queue).select(
        "join_key",
        queue_no.alias("queue_no"),
        "feedback_id",
        "join_value",
        "ingested_at",
    )


def sweep_to_convergence(
    pending: DataFrame, index: DataFrame, max_rows: int | None, scratch: Scratch
) -> DataFrame:
    """Run sweeps with a fixed cap until one links nothing. Returns `sweep_no`, `starved` and `link` per pending row.

    A row is starved if it has a match in the index but unmatched rows ahead of it fill the cap. Each pass links all of
    its matches up to some position in the backlog, so the sweeps reduce to two advancing cursors. The backlog is joined
    and numbered once, and a sweep reads only the running counts between a cursor's old and new positions.
    """
    matches = {"trace_id": col("trace_known"), "tracking_id": isnotnull("match_count")}
    conditions = {"matched_twice": matches["trace_id"] & matches["tracking_id"]}
    for key, other_key in permutations(JOIN_KEYS):
        is_queued = isnotnull(key)
        conditions |= {
            f"{key}_queued": is_queued,
            f"{key}_matched": matches[key],
            f"{key}_relieved": is_queued & matches[other_key],
        }
    df = scratch.keep(
        skew_safe_join(
            with_trace_known(pending, index), tracking_candidates(index), "tracking_id"
        )
    )
    df = scratch.keep(
        with_row_number(df, [], FEEDBACK_KEY_COLUMNS, scratch, **conditions)
    )

    running_counts = df.select("place", *conditions)
    cursors = dict.fromkeys(JOIN_KEYS, dict.fromkeys(running_counts.columns, 0))
    positions = {key: [] for key in JOIN_KEYS}
    linked_count = None
    while linked_count != (linked_count := _count_linked_within(cursors)):
        for key, other_key in permutations(JOIN_KEYS):
            cursors[key] = _advance_cursor(
                running_counts, key, cursors[key], cursors[other_key], max_rows
            )
            positions[key].append(cursors[key]["place"])

    sweep_numbers = {
        key: when(matches[key], _bisect_sweep_number(positions[key]))
        for key in JOIN_KEYS
    }
    df = init_link_state(df).withColumn("sweep_no", least(*sweep_numbers.values()))
    for key in JOIN_KEYS:
        df = reconcile(df, key, sweep_numbers[key] == col("sweep_no"))
    starved_expr = (
        "link IS NULL AND (trace_known OR match_count IS NOT NULL) AS starved"
    )
    return df.selectExpr(*FEEDBACK_KEY_COLUMNS, "sweep_no", starved_expr, "link")


def _count_linked_within(cursors: dict[str, dict[str, int]]) -> int:
    overlap = min(counts["matched_twice"] for counts in cursors.values())
    return sum(counts[f"{key}_matched"] for key, counts in cursors.items()) - overlap


def _advance_cursor(
    running_counts: DataFrame,
    key: str,
    cursor: dict,
    other_cursor: dict,
    max_rows: int | None,
) -> dict[str, int]:
    """Return the running counts at the last position up to which at most `max_rows` rows are still queued for this pass."""
    candidates = running_counts.filter(col("place") > cursor["place"])
    if max_rows is not None:
        capacity = (
            max_rows
            + cursor[f"{key}_matched"]
            - min(cursor["matched_twice"], other_cursor["matched_twice"])
        )
        # Rows matched by the other pass have left this queue, but only up to that pass's cursor.
        queued_count = col(f"{key}_queued")
        dequeued_col = f"{key}_relieved"
        candidates = candidates.filter(
            (queued_count <= capacity + other_cursor[dequeued_col])
            & (queued_count <= capacity + col(dequeued_col))
        )
    last_row = candidates.orderBy(desc("place")).first()
    return last_row.asDict() if last_row else cursor


def _bisect_sweep_number(positions: list[int], offset: int = 0) -> Column:
    """Binary search the ascending cursor positions for the number of the first sweep to reach the row, else null."""
    if len(positions) == 1:
        return when(col("place") <= positions[0], offset + 1)
    mid = len(positions) // 2
    left_branch = when(
        col("place") <= positions[mid - 1],
        _bisect_sweep_number(positions[:mid], offset),
    )
    return left_branch.otherwise(_bisect_sweep_number(positions[mid:], offset + mid))
