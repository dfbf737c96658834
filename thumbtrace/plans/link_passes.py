"""The four passes the streaming linker uses to link unmatched feedback. A sweep runs only the last two."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
)

from thumbtrace.operators.joins import skew_safe_join, bloom_prefilter, with_key_exists
from thumbtrace.operators.linking import count_clamped, trace_link, tracking_link
from thumbtrace.operators.reconciliation import (
    JOIN_KEYS,
    is_recent,
    select_new_links,
    set_link_if_absent,
    reconcile,
    backlog_cap_predicate,
    init_link_state,
)
from thumbtrace.operators.traces import tagged_id, tracking_candidates
from thumbtrace.schemas import RECONCILED_SUFFIX, TRACE_ID_VERIFIED, TRACKING_ID_MATCH
from thumbtrace.settings import BacklogLimits
from thumbtrace.sources.scratch import Scratch
from thumbtrace.sources.tables import TraceIndex

# Maps each pass's metric name to the link reason it assigns.
LINK_COUNTS = {
    "linked_by_trace_id": TRACE_ID_VERIFIED,
    "linked_by_tracking_id": TRACKING_ID_MATCH,
    "reconciled_by_trace_id": TRACE_ID_VERIFIED + RECONCILED_SUFFIX,
    "reconciled_by_tracking_id": TRACKING_ID_MATCH + RECONCILED_SUFFIX,
}


class LinkPassRunner:
    """Runs the link passes in method definition order, each on the rows that are still unlinked.

    Feedback is scanned once, keeping only rows that at least one pass could link. The index is scanned once for both
    join keys and filtered to those rows' ids before any shuffle; if there are no such rows, it is not read at all.
    The passes themselves are column expressions.
    """

    def __init__(
        self,
        unmatched: DataFrame,
        index: TraceIndex,
        backlog: BacklogLimits,
        now: datetime,
        scratch: Scratch,
    ) -> None:
        self._index, self._scratch = index, scratch
        self._eligible = is_recent(backlog.lookback_hours, now)
        self._max_rows = backlog.max_rows
        self._rows = init_link_state(unmatched)
        self._sizes: dict[str, int] = {}
        self._counted = Observation()

    def link_by_trace_id(self, trace_batch: DataFrame) -> int:
        """Link rows of any age whose submitted trace id is in `trace_batch`, which must have one row per trace.

        Returns the number of unmatched input rows, since this is the only pass that scans all of them.
        """
        input_metrics = Observation()
        df = with_key_exists(
            self._rows, trace_batch.select("trace_id"), "trace_delivered"
        )
        df = with_key_exists(
            df, trace_batch.select("tracking_id").distinct(), "conversation_delivered"
        )
        df = set_link_if_absent(df, trace_link(), col("trace_delivered")).observe(
            input_metrics, count("*").alias("rows")
        )
        # The next pass links every row whose conversation is in the batch, so those rows don't count toward a cap.
        self._eligible &= ~col("conversation_delivered")
        self._keep(
            df.filter(
                col("trace_delivered") | col("conversation_delivered") | self._eligible
            )
        )
        return input_metrics.get["rows"]

    def link_by_tracking_id(self) -> None:
        """Link rows of any age whose conversation is in the trace batch, counting matches across the whole index."""
        conversation_in_batch = col("conversation_delivered")
        self._look_up(also=isnotnull("link") | conversation_in_batch)
        self._rows = set_link_if_absent(
            self._rows, tracking_link(), conversation_in_batch
        )

    def reconcile_by_trace_id(self) -> None:
        """Link the backlog by trace id, regardless of when the traces were indexed."""
        if not self._sizes:
            # A sweep skips the first two passes and starts here.
            self._keep(self._rows.filter(self._eligible))
            self._look_up(also=lit(False))
        self._rows = reconcile(self._rows, "trace_id", col("in_trace_backlog"))

    def reconcile_by_tracking_id(self) -> DataFrame:
        """Reselect the backlog, link it by tracking id against the whole index, and return new links from all passes."""
        links = select_new_links(
            reconcile(self._rows, "tracking_id", self._backlog("tracking_id"))
        )
        count_exprs = (
            expr(f"count_if(link_reason = '{reason}') AS {name}")
            for name, reason in LINK_COUNTS.items()
        )
        return links.observe(self._counted, *count_exprs, count_clamped())

    def counts(self) -> dict[str, int]:
        """Return the `LINK_COUNTS` and `clamped_counts` metrics. Call only after the links have been written."""
        return self._counted.get

    def _backlog(self, join_key: str, caps: int = 1) -> Column:
        max_rows = None if self._max_rows is None else caps * self._max_rows
        return backlog_cap_predicate(
            self._rows,
            join_key,
            self._eligible,
            max_rows,
            self._scratch,
            self._sizes["backlog"],
        )

    def _keep(self, df: DataFrame) -> None:
        is_unlinked = isnull("link")
        count_exprs = {
            "unlinked": count_if(is_unlinked),
            "backlog": count_if(is_unlinked & self._eligible),
        }
        self._rows, self._sizes = self._scratch.keep_measured(df, **count_exprs)

    def _look_up(self, also: Column) -> None:
        """Keep reconciliation candidates and rows matching `also`, and add their index matches for both join keys."""
        df = self._rows.withColumn("in_trace_backlog", self._backlog("trace_id"))
        # Twice the cap is enough: the last pass extends past its cap only by the rows that the previous pass links.
        df = df.filter(
            also | col("in_trace_backlog") | self._backlog("tracking_id", caps=2)
        )
        lookup_ids = _explode_join_keys(df.filter("link IS NULL")).select("id")
        indexed_traces = self._index.narrowed(
            lambda traces: _filter_traces_by_ids(_explode_join_keys(traces), lookup_ids)
        )
        matches = tracking_candidates(
            indexed_traces.withColumn("tracking_id", col("id"))
        )
        matches = matches.selectExpr(
            "tracking_id AS id", "match_count", "latest_trace_id"
        )
        matches = (
            self._scratch.keep(matches) if self._sizes["unlinked"] else matches.limit(0)
        )
        df = with_key_exists(
            df.withColumn("id", tagged_id("trace_id")),
            matches.select("id"),
            "trace_known",
        )
        self._rows = skew_safe_join(
            df.withColumn("id", tagged_id("tracking_id")), matches, "id"
        ).drop("id")


def _explode_join_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("id", explode(array(*map(tagged_id, JOIN_KEYS))))


def _filter_traces_by_ids(traces: DataFrame, ids: DataFrame) -> DataFrame:
    return skew_safe_join(
        bloom_prefilter(traces, ids, "id"), ids.distinct(), "id", how="left_semi"
    )
