"""Validate each query on the sample tables against SQL, the tokenizer library, brute force or held-out labels."""

import base64
import hashlib
import zlib
from statistics import mean

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    parametrize_queries,
    read_rows,
    run_duckdb_query,
)
from thumbtrace.llm import queries, queries_sql

pytestmark = pytest.mark.parametrize("data_dir", ["sample"], indirect=True)

STATEMENTS = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_words: queries_sql.REPEATED_WORDS,
}
LABELS = {
    queries.toxicity_scores: ("toxic", 0.5),
    queries.quality_scores: ("quality", 0.3),
}


@parametrize_queries(*STATEMENTS)
def test_query_matches_reference_sql(result, data_dir, query):
    expected = run_duckdb_query(data_dir, STATEMENTS[query])
    assert_same_rows(result, expected)
    assert list(result[0]) == list(expected[0])


@parametrize_queries(*LABELS)
def test_predictions_match_held_out_labels(result, data_dir, query):
    (label_col, threshold), rows_by_id = LABELS[query], {
        row["doc_id"]: row for row in result
    }
    assert len(result) == len(rows_by_id) == len(read_rows(data_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    held_out = [
        labels
        for labels in read_rows(data_dir, "labels")
        if rows_by_id[labels["doc_id"]]["held_out"]
    ]
    assert (
        mean(
            rows_by_id[labels["doc_id"]]["predicted"] == labels[label_col]
            for labels in held_out
        )
        >= 0.95
    )


@parametrize_queries(queries.archived_pages)
def test_archived_pages(result, data_dir):
    payloads = {
        page["page_id"]: (page["html"] or "").encode()
        for page in read_rows(data_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": (
                "response" if max_id_by_payload[payload] == page_id else "revisit"
            ),
            "refers_to": (
                None
                if max_id_by_payload[payload] == page_id
                else max_id_by_payload[payload]
            ),
        }
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(queries.packed_pieces)
def test_packed_pieces(result, data_dir, encode):
    token_ids = {
        row["doc_id"]: np.array([*encode(row["text"]), 2], "<u4")
        for row in read_rows(data_dir, "documents")
    }
    for row in result:
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row["length"] for row in result) == total_tokens
    assert len({row["sequence_id"] for row in result}) <= 1.01 * total_tokens / 1024


@parametrize_queries(queries.token_counts)
def test_token_counts(result, data_dir, encode):
    counts = {
        row["doc_id"]: len(encode(row["text"]))
        for row in read_rows(data_dir, "documents")
    }
    actual = {row["doc_id"]: (row["n_tokens"], row["over_limit"]) for row in result}
    assert actual == {doc_id: (count, count > 1024) for doc_id, count in counts.items()}


@parametrize_queries(queries.nearest_embeddings)
def test_nearest_embeddings(result, data_dir):
    rows = read_rows(data_dir, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    nearest_ids = ids[np.argsort(-scores, axis=1)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in zip(ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in vec_ids
    }
    assert len(result) == len(expected)
    assert len(
        {(row["query_id"], row["vec_id"]) for row in result} & expected
    ) >= 0.9 * len(expected)


@parametrize_queries(queries.url_verdicts)
def test_url_verdicts(result, data_dir):
    assert sorted(row["page_id"] for row in result) == sorted(
        page["page_id"] for page in read_rows(data_dir, "pages")
    )
    matched_rows = [row for row in result if row["rule"]]
    assert {(row["rule"], row["verdict"]) for row in matched_rows} == {
        (str(rule), rule.verdict) for rule in queries.URL_RULES
    }
    assert (
        mean(
            (row["block_probability"] > 0.5) == (row["verdict"] == "block")
            for row in matched_rows
        )
        >= 0.8
    )
