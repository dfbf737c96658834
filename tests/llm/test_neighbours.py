"""Tests that approximate nearest-neighbour search reaches 90% recall and returns exact scores."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import conflicting_columns, table
from thumbtrace.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from thumbtrace.llm.neighbours import VectorIndex, nearest_neighbours


def make_vectors_df(spark, vectors: list, ids: list | None = None):
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    ids = ids or list(range(len(vectors)))
    return table(
        spark,
        vec_id=ids,
        embedding=embeddings,
        **(conflicting_columns(len(ids), "buckets", "score") if ids else {})
    )


def exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    vectors = np.random.default_rng(0).normal(size=(20, 7))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hasher = CrossPolytopeHash(dimensions=7, radius=1.0, tables=2, bits=10)
    all_probes = hasher.probes(vectors, 5000)
    assert (all_probes[:, :, 0] == hasher.buckets(vectors)).mean() > 0.9
    assert np.array_equal(
        np.sort(all_probes.reshape(20, -1)), np.tile(np.arange(2048), (20, 1))
    )


def test_limited_probes_are_prefix_of_full_probe_sequence():
    queries = np.random.default_rng(0).normal(size=(20, 7))
    hasher = CrossPolytopeHash(dimensions=7, radius=1.0, tables=2, bits=10)
    assert np.array_equal(
        hasher.probes(queries, 37), hasher.probes(queries, 10**6)[:, :, :37]
    )


@pytest.mark.parametrize("shape", ["uneven_lengths", "clusters"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 24))
    if shape == "clusters":
        vectors = vectors / 4 + rng.normal(size=(50, 24))[rng.integers(50, size=2000)]
    else:
        vectors *= rng.lognormal(0, 0.5, (2000, 1))
    vectors = vectors.astype(np.float32)
    vectors_df = make_vectors_df(spark, vectors.tolist())

    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), k=10
    ).collect()

    expected = {
        (query_id, vec_id)
        for query_id in range(0, 2000, 5)
        for vec_id in exact_neighbours(vectors, query_id, 10)
    }
    assert len(actual) == len(expected) and len(
        {(row.query_id, row.vec_id) for row in actual} & expected
    ) >= 0.9 * len(expected)
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    exact_scores = [
        vectors[row.query_id].astype(float) @ vectors[row.vec_id] for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_search_returns_top_k_of_probed_buckets_and_adds_probes_when_needed(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 20)).astype(np.float32)
    vectors_df = make_vectors_df(spark, vectors.tolist())
    index = replace(VectorIndex.build(vectors_df, bucket_rows=16), tile_rows=150)

    actual = sorted(
        index.search(vectors_df.filter("vec_id < 200"), k=5, probes=4).collect()
    )

    buckets = index.hashing.buckets(vectors.astype(float))
    expected = []
    for query_id in range(200):
        for probes in (4, 32, 256):
            is_candidate = np.isin(
                buckets, index.hashing.probes(vectors[[query_id]].astype(float), probes)
            ).any(axis=1)
            candidates = [
                vec_id
                for vec_id in exact_neighbours(vectors, query_id, 3000)
                if is_candidate[vec_id]
            ]
            if len(candidates) >= 5:
                break
        expected += candidates[:5]
    assert expected != [
        vec_id
        for query_id in range(200)
        for vec_id in exact_neighbours(vectors, query_id, 5)
    ]
    assert [row.vec_id for row in actual] == expected


def test_search_fully_scans_skewed_bucket_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [np.full((100, 3), 1.5), 1 + rng.normal(0, 0.2, (200, 3))]
    ).astype(np.float32)
    vectors_df = make_vectors_df(spark, vectors.tolist())
    index = replace(VectorIndex.build(vectors_df, tables=2), tile_rows=16)
    actual = sorted(
        index.search(vectors_df.filter("vec_id % 3 = 0"), k=5, probes=8).collect()
    )
    expected = [
        vec_id
        for query_id in range(0, 300, 3)
        for vec_id in exact_neighbours(vectors, query_id, 5)
    ]
    assert [row.vec_id for row in actual] == expected


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vectors = [[1.0, 0.0], [-2.0, 1.0], [3.0], [3.0], [1.0], [9.0, 9.0]]
    vectors_df = make_vectors_df(
        spark, invalid_vectors + valid_vectors, [*range(6), 6, 7, 8, 8, 8, None]
    )
    neighbours_df = VectorIndex.build(vectors_df, tables=1).search(
        vectors_df.filter("vec_id <= 6"), k=5, probes=1
    )
    assert sorted(neighbours_df.collect()) == [(6, 1, 8, 3.0), (6, 2, 7, -2.0)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    assert not nearest_neighbours(empty_df, empty_df, k=3).collect()
