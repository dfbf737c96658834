"""Tests for the physical plan properties that let the jobs scale, which are visible even on small tables."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tests.support import (
    NOW,
    parametrize_queries,
    collect_by_key,
    make_df,
    stored,
    trace,
)
from thumbtrace.operators.components import connected_components
from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.operators.linking import link_at_ingest
from thumbtrace.operators.reconciliation import lookback_start
from thumbtrace.operators.traces import TraceLookups
from thumbtrace.queries import audits, linking, requests
from thumbtrace.schemas import FEEDBACK_SCHEMA, TRACE_INDEX_SCHEMA


@pytest.fixture
def plan_of(capsys):
    """Return a function that runs a query and returns its final physical plan."""

    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@contextmanager
def changed_settings(spark, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def test_join_to_aggregated_table_splits_skewed_partition(spark, plan_of):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with changed_settings(spark, skew_join_settings):
        assert "skew=true" in plan_of(
            skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        )


def test_small_batch_filters_trace_log_before_shuffle(spark, plan_of, sample_dir):
    batch_df = spark.read.parquet(f"{sample_dir}/submissions.parquet").select(
        "trace_id", "tracking_id"
    )
    lookups = TraceLookups.of(spark.read.parquet(f"{sample_dir}/traces.parquet"))
    plan = plan_of(link_at_ingest(batch_df, lookups.asked_by(batch_df)))
    operators = re.findall(r"Exchange hashpartitioning|LeftSemi|FileScan", plan)
    assert list(zip(operators, operators[1:])).count(("LeftSemi", "FileScan")) == 2


def test_tracking_id_lookup_does_not_shuffle_index(spark, plan_of, index):
    for i in range(3):
        index.merge(make_df(spark, [trace("t", f"track-{i}")], TRACE_INDEX_SCHEMA))
    plan = plan_of(
        index.matching(
            make_df(spark, [trace(None, "track-2")], TRACE_INDEX_SCHEMA), "tracking_id"
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["tracking_id"]


@pytest.mark.parametrize(
    ("query", "joins", "scans"),
    [(linking.link_submissions, 2, 3), (audits.unmatched_diagnosis, 1, 4)],
)
def test_full_tables_are_joined_once_per_lookup(
    spark, plan_of, sample_dir, query, joins, scans
):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(query(spark, sample_dir))
    assert (len(re.findall(r"\w+Join\b", plan)), plan.count("FileScan")) == (
        joins,
        scans,
    )


def test_lookback_prunes_date_partitions(spark, plan_of, feedback):
    feedback.replace(
        make_df(spark, [stored("old", -5 * 86_400), stored("recent")], FEEDBACK_SCHEMA)
    )
    unmatched_df = feedback.unmatched(since=lookback_start(48, NOW))
    assert re.search(
        r"PartitionFilters: \[[^\]]*ingest_date\S* >= 2026-03-30", plan_of(unmatched_df)
    )
    assert list(collect_by_key(unmatched_df, "feedback_id", "ingested_at")) == [
        "recent"
    ]


def test_linking_prunes_long_text_columns(spark, plan_of, sample_dir):
    plan = plan_of(linking.link_submissions(spark, sample_dir))
    assert "response_preview" not in plan and "feedback_comment" not in plan


@parametrize_queries(
    requests.payload_identity,
    requests.tracking_recent_duplicates,
    linking.windowed_link_candidates,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, plan_of, sample_dir, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(query(spark, sample_dir))
    )


def test_long_chain_forms_one_connected_component(spark, scratch):
    edges_df = spark.range(198).where("id != 149").selectExpr("id AS a", "id + 1 AS b")
    components = collect_by_key(
        connected_components(edges_df, scratch), "node", "component"
    )
    assert components == {node: 0 if node < 150 else 150 for node in range(199)}
