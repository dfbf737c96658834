"""Tests for the shuffle volume of the linker's passes."""

from tests.support import NOW, collect_by_key, make_df, stored
from tests.volumes import shuffles
from thumbtrace.operators.linking import unmatched
from thumbtrace.plans.link_passes import LinkPassRunner
from thumbtrace.schemas import FEEDBACK_SCHEMA
from thumbtrace.settings import NO_BACKLOG_LIMITS


def test_first_pass_shuffles_incoming_traces_once(spark, scratch, index):
    traces_df = spark.range(5000).selectExpr(
        "concat('t', id) AS trace_id", "concat('track-', id % 10) AS tracking_id"
    )
    unmatched_df = unmatched(
        make_df(spark, [stored("a", trace_id="t7"), stored("b")], FEEDBACK_SCHEMA)
    )
    with shuffles(spark) as shuffle_metrics:
        assert (
            LinkPassRunner(
                unmatched_df, index, NO_BACKLOG_LIMITS, NOW, scratch
            ).link_by_trace_id(traces_df)
            == 2
        )
    assert shuffle_metrics["rows"] < 6000


def test_backlog_too_large_to_broadcast_does_not_shuffle_index(spark, scratch, index):
    id_exprs = (
        "concat('t', id) AS trace_id",
        "concat('track-', id DIV 2) AS tracking_id",
    )
    index.replace(
        spark.range(20_000).selectExpr(
            *id_exprs, "timestamp_seconds(id) AS request_time"
        )
    )
    rows = [stored("a", trace_id="t7"), stored("b"), stored("c", tracking_id="unknown")]
    with shuffles(spark) as shuffle_metrics:
        runner = LinkPassRunner(
            unmatched(make_df(spark, rows, FEEDBACK_SCHEMA)),
            index,
            NO_BACKLOG_LIMITS,
            NOW,
            scratch,
        )
        runner.reconcile_by_trace_id()
        links = collect_by_key(
            runner.reconcile_by_tracking_id(),
            "feedback_id",
            "link_target_trace_id",
            "link_match_count",
        )
    assert links == {"a": ("t7", 1), "b": ("t3", 2)}
    assert shuffle_metrics["rows"] < 100
