"""Test that operators that write files, hold per-task state or number rows are idempotent under task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.corpus import TextGenerator, documents
from tests.support import NOW, assert_same_rows, collect_by_key, collect_rows
from thumbtrace.llm.packing import pack_documents
from thumbtrace.llm.repeats import remove_duplicate_spans
from thumbtrace.llm.warc import resolve_revisits, read_records, write_archives

TEXTS = [TextGenerator(doc_id % 40).text(60) for doc_id in range(90)]


@pytest.fixture
def unreliable(spark, tmp_path):
    """Documents DataFrame whose tasks deliberately fail on their first attempt, after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            (tmp_path / "failed").touch()
            raise OSError("a made-up failure")

    df = documents(spark, TEXTS)
    yield df.mapInArrow(fail_first_attempt, df.schema)
    assert (tmp_path / "failed").exists()


def test_archives_each_page_exactly_once_on_retry(unreliable: DataFrame, tmp_path):
    pages = unreliable.selectExpr(
        "doc_id AS page_id", "'a.test' AS url", "text AS html"
    )
    warc_dir = f"{tmp_path}/warc"
    records = resolve_revisits(
        read_records(write_archives(pages, warc_dir, NOW), warc_dir)
    )
    assert collect_by_key(records, "page_id", "payload") == {
        page_id: text.encode() for page_id, text in enumerate(TEXTS)
    }


def test_removes_only_later_duplicate_spans_on_retry(unreliable: DataFrame):
    removed_counts = collect_by_key(
        remove_duplicate_spans(unreliable, window=13), "doc_id", "n_removed"
    )
    assert removed_counts == {
        doc_id: 0 if doc_id < 40 else 60 for doc_id in range(len(TEXTS))
    }


def test_packing_is_deterministic_on_retry(
    spark, unreliable: DataFrame, tokenizer_file
):
    packing_args = tokenizer_file, 128, 2
    expected = collect_rows(pack_documents(documents(spark, TEXTS), *packing_args))
    assert_same_rows(collect_rows(pack_documents(unreliable, *packing_args)), expected)
