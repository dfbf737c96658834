"""Tests for table storage: atomic writes, idempotent replays, link updates, compaction and in-place imports."""

from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    collect_rows,
    stored,
    trace,
    write_file,
)
from thumbtrace.plans.provision import compact_tables, create_tables, register_tables
from thumbtrace.schemas import FEEDBACK_SCHEMA, LINK_UPDATES_SCHEMA, TRACE_INDEX_SCHEMA
from thumbtrace.sources import batches
from thumbtrace.sources.filesystem import StoragePath
from thumbtrace.sources.tables import FeedbackTable


def make_link_changes(spark, target_trace_id: str, *rows: dict):
    link = {"link_mode": "trace_id_match", "link_target_trace_id": target_trace_id}
    return make_df(spark, [row | link for row in rows], LINK_UPDATES_SCHEMA)


def get_link_targets(table: FeedbackTable) -> dict:
    return collect_by_key(table.read(), "feedback_id", "link_target_trace_id")


def test_new_tables_are_empty_and_creation_is_idempotent(spark, feedback, index):
    assert (feedback.read().schema, index.read().schema) == (
        FEEDBACK_SCHEMA,
        TRACE_INDEX_SCHEMA,
    )
    assert feedback.read().isEmpty() and index.read().isEmpty()
    feedback.append(make_df(spark, [stored("a")], FEEDBACK_SCHEMA))
    create_tables(spark, feedback.location, index.location)
    assert get_link_targets(feedback) == {"a": None}


def test_writes_are_atomic_and_replays_are_idempotent(spark, feedback):
    df = make_df(spark, [stored("a")], FEEDBACK_SCHEMA)
    failing_df = df.withColumn("pims", raise_error("made to fail").cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        feedback.append(failing_df, "batch-1")
    assert get_link_targets(feedback) == {}

    feedback.append(df, "batch-1")
    feedback.append(df, "batch-1")
    with pytest.raises(Exception, match="made to fail"):
        feedback.replace(failing_df)
    assert get_link_targets(feedback) == {"a": None}


def test_existing_link_is_not_overwritten(spark, feedback):
    rows = (
        stored("a"),
        stored("b", link_mode="tracking_id_exact_match", link_target_trace_id="own"),
        stored("c"),
    )
    feedback.append(make_df(spark, rows, FEEDBACK_SCHEMA))
    feedback.link(make_link_changes(spark, "m", *rows[:2]))
    for later_target in ("a", "z"):
        feedback.link(make_link_changes(spark, later_target, rows[0]))
    assert get_link_targets(feedback) == {"a": "m", "b": "own", "c": None}
    assert collect_by_key(feedback.unmatched(), "feedback_id", "tracking_id") == {
        "c": "track-1"
    }


def test_committed_link_is_not_overwritten_by_in_flight_write(
    spark, feedback, monkeypatch
):
    feedback.append(make_df(spark, [stored("a"), stored("b")], FEEDBACK_SCHEMA))

    def commit_after_linker(staging_path: StoragePath, target: StoragePath) -> bool:
        monkeypatch.undo()
        feedback.link(make_link_changes(spark, "by-linker", stored("a")))
        assert get_link_targets(feedback) == {"a": "by-linker", "b": None}
        return staging_path.move_to(target)

    monkeypatch.setattr(StoragePath, "move_to", commit_after_linker)
    feedback.link(make_link_changes(spark, "by-sweep", stored("a"), stored("b")))
    assert get_link_targets(feedback) == {"a": "by-linker", "b": "by-sweep"}


def test_read_scans_bounded_number_of_directories(spark, feedback, index, monkeypatch):
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    for name in "abcde":
        feedback.append(make_df(spark, [stored(name)], FEEDBACK_SCHEMA))
        feedback.link(make_link_changes(spark, name, *map(stored, {"a", name})))
        index.merge(
            make_df(
                spark, [trace(name, name), trace("moving", name)], TRACE_INDEX_SCHEMA
            )
        )

    assert get_link_targets(feedback) == {name: name for name in "abcde"}
    assert collect_by_key(index.read(), "trace_id", "tracking_id") == {
        name: name for name in "abcde"
    } | {"moving": "e"}
    for table in (feedback, index):
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2 * (
            1 + batches.FOLD_EVERY
        )


def test_catalog_reflects_latest_writes(spark, feedback, index):
    def assert_catalog_in_sync() -> None:
        for name, table in {"named_feedback": feedback, "named_index": index}.items():
            catalog_df = spark.newSession().sql(f"SELECT * FROM {name}")
            assert catalog_df.dtypes == table.read().dtypes
            assert_same_rows(collect_rows(catalog_df), collect_rows(table.read()))

    register_tables(
        spark,
        feedback.location,
        index.location,
        "default.named_feedback",
        "named_index",
    )
    feedback.append(
        make_df(spark, [stored("a"), stored("b", -86_400)], FEEDBACK_SCHEMA)
    )
    for target in ("first", "second", "third"):
        FeedbackTable(spark, feedback.location).link(
            make_link_changes(spark, target, stored("a"))
        )
        index.merge(make_df(spark, [trace("t", target)], TRACE_INDEX_SCHEMA))
    assert_catalog_in_sync()
    compact_tables(spark, feedback.location, index.location)
    assert_catalog_in_sync()
    feedback.rewrite(lambda df: df.limit(0))
    assert spark.table("named_feedback").isEmpty()


def test_rewrite_preserves_concurrent_writes(spark, feedback):
    feedback.append(make_df(spark, [stored("a"), stored("gone")], FEEDBACK_SCHEMA))

    def purge_with_concurrent_writes(df):
        feedback.append(make_df(spark, [stored("b")], FEEDBACK_SCHEMA))
        feedback.link(make_link_changes(spark, "t", stored("a"), stored("gone")))
        return df.filter("feedback_id != 'gone'")

    feedback.rewrite(purge_with_concurrent_writes)
    feedback.append(make_df(spark, [stored("gone", seconds=5)], FEEDBACK_SCHEMA))
    assert get_link_targets(feedback) == {"a": "t", "b": None, "gone": None}


def test_concurrent_rewrites_raise_error(feedback):
    def rewrite_concurrently(df):
        feedback.replace(df)
        return df

    with pytest.raises(FileExistsError, match="at once"):
        feedback.rewrite(rewrite_concurrently)


def test_upserted_trace_no_longer_matches_previous_tracking_id(spark, index):
    index.append(
        make_df(
            spark,
            [trace("a", "x", 1), trace("a", "y", 0), trace("b", "x"), trace("c", "y")],
            TRACE_INDEX_SCHEMA,
        )
    )
    for batch in (
        [trace("d", "x")],
        [trace("b", "y"), trace("c", "x")],
        [trace("c", None, None)],
    ):
        index.merge(make_df(spark, batch, TRACE_INDEX_SCHEMA))

    assert collect_by_key(index.read(), "trace_id", "tracking_id") == {
        "a": "x",
        "b": "y",
        "c": None,
        "d": "x",
    }
    lookup_keys_df = make_df(
        spark,
        [trace(None, "x"), trace(None, "x"), trace(None, None)],
        TRACE_INDEX_SCHEMA,
    )
    assert collect_by_key(
        index.matching(lookup_keys_df, "tracking_id"), "trace_id", "tracking_id"
    ) == {"a": "x", "d": "x"}


def test_compaction_deduplicates_trace_ids(spark, index):
    index.append(
        make_df(
            spark, [trace("a", "newer", 1), trace("a", "older", 0)], TRACE_INDEX_SCHEMA
        )
    )
    index.compact()
    assert collect_by_key(index.read(), "trace_id", "tracking_id") == {"a": "newer"}


def test_compacted_table_is_readable_without_superseded_directories(
    spark, feedback, index, tmp_path
):
    feedback.append(make_df(spark, [stored("a"), stored("b")], FEEDBACK_SCHEMA))
    feedback.link(make_link_changes(spark, "t", stored("a")))

    superseded_paths = compact_tables(spark, feedback.location, index.location)

    def ignore_superseded(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{directory}/{name}" in superseded_paths]

    copy_path = copytree(feedback.location, tmp_path / "rest", ignore=ignore_superseded)
    assert (
        not list(Path(copy_path).glob("*/batches/batch=*"))
        and len(list(Path(copy_path).glob("rows/**/*.parquet"))) == 1
    )
    assert get_link_targets(FeedbackTable(spark, str(copy_path))) == {
        "a": "t",
        "b": None,
    }


def test_adopt_reads_source_in_place_without_modifying_it(spark, feedback, tmp_path):
    export_path = tmp_path / "export.parquet"
    write_file(export_path, [stored("a")], FEEDBACK_SCHEMA)
    original_bytes = export_path.read_bytes()

    feedback.adopt(str(export_path))
    feedback.append(make_df(spark, [stored("b")], FEEDBACK_SCHEMA))
    feedback.link(make_link_changes(spark, "t", stored("a")))

    assert get_link_targets(feedback) == {"a": "t", "b": None}
    assert list(collect_by_key(feedback.appended(), "feedback_id", "pims")) == ["b"]
    assert export_path.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        feedback.adopt(str(export_path))
