"""Approximate nearest neighbour search by inner product, using cross-polytope LSH and exact reranking.

Vectors and queries are co-partitioned by cell, a range of buckets with the same leading axes. Each query is shuffled
once to every cell it probes, with a bitmask of the probed buckets, and is scored only against those buckets. Skewed
cells are split into tiles on both sides, which bounds the queries and vectors per task without losing candidates.

Input rows have `vec_id` and `embedding`. Rows with a null id are dropped, as are vectors that are null, zero, or have a
null or non-finite component. Duplicate ids resolve to the greatest vector. Short vectors are zero-padded.
Other columns are ignored, and the result is empty if there are no vectors or no queries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from thumbtrace.llm.arrays import (
    Batches,
    lengths_to_bounds,
    run_start_mask,
    to_list_array,
    to_matrix,
    rows_of,
    to_struct_array,
)
from thumbtrace.llm.cross_polytope import CrossPolytopeHash
from thumbtrace.llm.frames import Checkpoints, deduplicate_by_id
from thumbtrace.llm.id_filter import approx_semi_join, approx_anti_join
from thumbtrace.operators.joins import skew_safe_join

_log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double"
# Approximate element limit for any matrix in a task: one side of a tile, its scores, or the probe scores.
_MATRIX_SIZE = 1 << 20
_MAX_CELL_BITS = 5

# Query row indices and vector row indices, where every query-vector combination is a candidate pair.
CandidateBlock = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TuningResult:
    """The number of buckets to probe per hash table, and the recall it achieved on the query sample."""

    probes: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.96
) -> DataFrame:
    """Build an index, tune the probe count to `target_recall`, and search. See `VectorIndex.search` for the output."""
    index = VectorIndex.build(vectors)
    tuning = index.tune(queries, k, target_recall)
    _log.info(
        "%d probes in each table find %.3f of the exact neighbours",
        tuning.probes,
        tuning.recall,
    )
    return index.search(queries, k, tuning.probes)


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of all valid vectors, each with a `content` hash and its `buckets`, one per hash table.

    A tile has about `tile_rows` rows on each side. Buckets in the same cell differ only in their low `cell_bits` bits.
    """

    rows: DataFrame
    hashing: CrossPolytopeHash
    tile_rows: int
    cell_bits: int

    @classmethod
    def build(
        cls, vectors: DataFrame, tables: int = 3, bucket_rows: int = 256
    ) -> VectorIndex:
        """Build an index with at least one full polytope per table, adding axes to get about `bucket_rows` per bucket.

        A search shuffles every vector once per table, so prefer more probes over more tables to improve recall.
        """
        valid_vectors = _get_valid_vectors(vectors)
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        count, dimensions, max_norm = valid_vectors.agg(
            F.count("*"), F.max(size("embedding")), F.max(sqrt(squared_norm))
        ).first()
        bits = max(
            (dimensions or 1).bit_length() + 1, (count // bucket_rows).bit_length()
        )
        hasher = CrossPolytopeHash(dimensions or 1, max_norm or 1.0, tables, bits)

        def hash_vectors(embeddings: pa.Array) -> pa.Array:
            return rows_of(hasher.buckets(_embedding_matrix(embeddings, hasher)))

        buckets = arrow_udf(hash_vectors, "array<long>")("embedding")
        hashed = valid_vectors.withColumns(
            {"content": xxhash64("embedding"), "buckets": buckets}
        )
        tile_rows = max(_MATRIX_SIZE // hasher.dimensions, bucket_rows)
        cell_bits = min(
            (tile_rows // bucket_rows).bit_length() - 1, bits, _MAX_CELL_BITS
        )
        return cls(
            Checkpoints(vectors.sparkSession).keep(hashed), hasher, tile_rows, cell_bits
        )

    def tune(
        self, queries: DataFrame, k: int, target_recall: float, sample_size: int = 200
    ) -> TuningResult:
        """Find the smallest probe count whose recall@k reaches `target_recall` on at most `sample_size` queries.

        The ground truth comes from one brute-force pass over all indexed vectors.
        """
        hasher = self.hashing
        sample = (
            _get_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"), "vec_id")
            .limit(sample_size)
            .toArrow()
        )
        sample = sample.sort_by("vec_id")
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = _embedding_matrix(sample["embedding"], hasher)

        def search_brute_force(batches: Batches) -> Batches:
            for batch in batches:
                vector_ids = batch["vec_id"].to_numpy()
                vectors = _embedding_matrix(batch["embedding"], hasher)
                all_pairs = _batch_queries(
                    np.arange(len(query_ids)), np.arange(len(vector_ids))
                )
                hits, vector_idx = _top_k_hits(
                    query_ids, query_vectors, vector_ids, vectors, all_pairs, k
                )
                yield hits.append_column("buckets", batch["buckets"].take(vector_idx))

        ground_truth = _rank_hits(
            self.rows.mapInArrow(
                search_brute_force, f"{_HITS_SCHEMA}, buckets array<long>"
            ),
            k,
        ).toArrow()
        if not len(ground_truth):
            return TuningResult(probes=1, recall=1.0)
        hit_query_ids = ground_truth["query_id"].to_numpy()
        hit_buckets = to_matrix(ground_truth["buckets"], hasher.tables)
        probes = 1
        probes_needed = np.full(len(ground_truth), np.inf)
        while np.isfinite(probes_needed).mean() < min(target_recall, 1):
            probes *= 2
            for query_id, probed_buckets in zip(
                query_ids,
                chain.from_iterable(_iter_probes(query_vectors, hasher, probes)),
            ):
                matches = (
                    probed_buckets == hit_buckets[hit_query_ids == query_id, :, None]
                ).any(axis=1)
                probes_needed[hit_query_ids == query_id] = np.where(
                    matches.any(axis=1), matches.argmax(axis=1) + 1, np.inf
                )
        probes = int(
            np.quantile(
                np.minimum(probes_needed, probes),
                min(target_recall, 1),
                method="inverted_cdf",
            )
        )
        return TuningResult(probes, float((probes_needed <= probes).mean()))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's approximate top `k` neighbours as `query_id`, `rank`, `vec_id` and `score`.

        The row with the query's own id is excluded. The score is the double-precision inner product, with ties broken
        by the smaller `vec_id`. Queries with fewer than `k` hits are retried with more probes, up to every bucket.
        """
        checkpoints = Checkpoints(queries.sparkSession)
        return self._search_until_full(
            self._contenders(k, checkpoints),
            _get_valid_vectors(queries),
            k,
            probes,
            checkpoints,
        )

    def _contenders(self, k: int, checkpoints: Checkpoints) -> DataFrame:
        """Return the indexed rows, keeping at most the first `k + 1` copies of each vector.

        Only the first `k` copies can rank in a top `k`, plus one more if the query is among them. Duplicates are
        counted by content hash, so only heavily duplicated vectors are shuffled and compared.
        """
        frequent_hashes, count = checkpoints.keep_counted(
            self.rows.groupBy("content").count().filter(col("count") > k + 1)
        )
        if not count:
            return self.rows
        copy_number = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        first_copies = (
            approx_semi_join(self.rows, frequent_hashes, "content")
            .withColumn("copy", copy_number)
            .filter(col("copy") <= k + 1)
        )
        return approx_anti_join(self.rows, frequent_hashes, "content").union(
            checkpoints.keep(first_copies.drop("copy"))
        )

    def _search_until_full(
        self,
        candidates: DataFrame,
        queries: DataFrame,
        k: int,
        probes: int,
        checkpoints: Checkpoints,
    ) -> DataFrame:
        query_cells, query_count = checkpoints.keep_counted(
            queries.withColumn("cells", self._probed_cells(probes))
        )
        hits = _rank_hits(self._tile_hits(candidates, query_cells, k, checkpoints), k)
        hits = hits.select("query_id", "rank", "vec_id", "score").distinct()
        results, metrics = checkpoints.keep_measured(
            hits, full=count_if(col("rank") == k)
        )
        if metrics["full"] == query_count or probes >= 1 << self.hashing.bits:
            return results
        complete_ids = results.filter(col("rank") == k).select("query_id")
        retry_queries = queries.join(
            complete_ids.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"
        )
        retry_results = self._search_until_full(
            candidates, retry_queries, k, probes * 8, checkpoints
        )
        return results.join(complete_ids, "query_id", "left_semi").unionByName(
            retry_results
        )

    def _probed_cells(self, probes: int) -> Column:
        """Build a column listing each `cell` a query probes, with a bitmask (`mask`) of the probed buckets in it."""
        hasher = self.hashing
        cell_size = 1 << self.cell_bits

        def group_by_cell(probed_buckets: np.ndarray) -> pa.Array:
            cells, offsets = np.divmod(
                np.sort(probed_buckets.reshape(len(probed_buckets), -1)), cell_size
            )
            is_cell_start = np.diff(cells, prepend=-1) > 0
            masks = np.bitwise_or.reduceat(
                1 << offsets.ravel(), np.flatnonzero(is_cell_start)
            )
            return to_list_array(
                to_struct_array(cell=cells[is_cell_start], mask=masks),
                lengths_to_bounds(is_cell_start.sum(axis=1)),
            )

        def choose_probes(embeddings: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    group_by_cell(batch)
                    for batch in _iter_probes(
                        _embedding_matrix(embeddings, hasher), hasher, probes
                    )
                ]
            )

        return arrow_udf(choose_probes, "array<struct<cell: long, mask: long>>")(
            "embedding"
        )

    def _tile_hits(
        self,
        candidates: DataFrame,
        query_cells: DataFrame,
        k: int,
        checkpoints: Checkpoints,
    ) -> DataFrame:
        hasher = self.hashing
        cell_size = 1 << self.cell_bits

        def rerank(tile: pa.Table) -> pa.Table:
            is_query, ids, masks = (
                tile[name].to_numpy() for name in ("asks", "vec_id", "mask")
            )
            vectors = _embedding_matrix(tile["embedding"], hasher)
            candidate_blocks = _group_by_bucket(masks[is_query], masks[~is_query])
            return pa.table(
                _top_k_hits(
                    ids[is_query],
                    vectors[is_query],
                    ids[~is_query],
                    vectors[~is_query],
                    candidate_blocks,
                    k,
                )[0]
            )

        cell_exprs = (
            f"bucket div {cell_size} AS cell",
            f"shiftleft(1L, int(bucket % {cell_size})) AS mask",
        )
        indexed = candidates.withColumn("bucket", explode("buckets"))
        indexed = indexed.selectExpr(
            "false AS asks", "vec_id", "embedding", *cell_exprs
        )
        combined = indexed.unionByName(
            query_cells.selectExpr(
                "true AS asks", "vec_id", "embedding", "inline(cells)"
            )
        )
        block_counts = combined.groupBy("cell").agg(
            ceil(count_if("asks") / self.tile_rows).alias("query_blocks"),
            ceil(count_if(~col("asks")) / self.tile_rows).alias("vector_blocks"),
        )
        combined = skew_safe_join(
            combined,
            checkpoints.keep(
                block_counts.filter("greatest(query_blocks, vector_blocks) > 1")
            ),
            "cell",
        )
        combined = combined.filter("coalesce(query_blocks * vector_blocks, 1) > 0")
        for side, is_own_side in (("query", col("asks")), ("vector", ~col("asks"))):
            num_blocks = coalesce(f"{side}_blocks", lit(1))
            own_block = when(is_own_side, array(pmod(xxhash64("vec_id"), num_blocks)))
            combined = combined.withColumn(
                f"{side}_block",
                explode(own_block.otherwise(sequence(lit(0), num_blocks - 1))),
            )
        tiles = combined.drop("query_blocks", "vector_blocks").groupBy(
            "cell", "query_block", "vector_block"
        )
        return tiles.applyInArrow(rerank, _HITS_SCHEMA)


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    df = df.select(col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(
        df.filter(is_finite & exists("embedding", lambda x: x != 0)),
        "vec_id",
        "embedding",
    )


def _embedding_matrix(embeddings: pa.Array, hasher: CrossPolytopeHash) -> np.ndarray:
    return to_matrix(embeddings, hasher.dimensions).astype(np.float64)


def _iter_probes(
    queries: np.ndarray, hasher: CrossPolytopeHash, probes: int
) -> Iterator[np.ndarray]:
    """Yield the buckets to probe, one batch of queries at a time."""
    batch_size = max(
        _MATRIX_SIZE // (2 * hasher.axes + probes * hasher.axes.bit_length()), 1
    )
    return (
        hasher.probes(queries[start : start + batch_size], probes)
        for start in range(0, len(queries), batch_size)
    )


def _group_by_bucket(
    query_masks: np.ndarray, vector_masks: np.ndarray
) -> Iterator[CandidateBlock]:
    """Pair the vectors in each bucket with the queries that probe it, using their bucket bitmasks."""
    for bucket_mask in np.unique(vector_masks):
        yield from _batch_queries(
            np.flatnonzero(query_masks & bucket_mask),
            np.flatnonzero(vector_masks == bucket_mask),
        )


def _batch_queries(
    query_idx: np.ndarray, vector_idx: np.ndarray
) -> Iterator[CandidateBlock]:
    batch_size = max(_MATRIX_SIZE // max(len(vector_idx), 1), 1)
    return (
        (query_idx[start : start + batch_size], vector_idx)
        for start in range(0, len(query_idx), batch_size)
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` ranks per query. A pair found by several hash tables gets a single rank.

    Spark limits each task's hits to `k` ranks before the shuffle.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _top_k_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    candidate_blocks: Iterable[CandidateBlock],
    k: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each query's top `k` hits among its candidates, and the row indices of the matched vectors.

    Candidates are shortlisted by matrix multiplication. Its rounding error depends on the tile shape, so the shortlist
    is rescored component by component. A pair then has the same score in every tile, and identical vectors tie exactly.
    """
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    # Running top `k` approximate scores per query, with the minimum in the first column.
    top_scores = np.full((len(queries), k), -np.inf)
    shortlists = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for query_idx, vector_idx in candidate_blocks:
        is_not_self = query_ids[query_idx, None] != vector_ids[vector_idx]
        approx_scores = np.where(
            is_not_self, queries[query_idx] @ vectors[vector_idx].T, -np.inf
        )
        top_scores[query_idx] = np.partition(
            np.hstack([top_scores[query_idx], approx_scores]), -k, axis=1
        )[:, -k:]
        shortlisted = np.nonzero(
            is_not_self
            & (approx_scores >= top_scores[query_idx, :1] - tolerance[query_idx, None])
        )
        shortlists.append(
            (
                query_idx[shortlisted[0]],
                vector_idx[shortlisted[1]],
                approx_scores[shortlisted],
            )
        )
    query_idx, vector_idx, approx_scores = map(np.concatenate, zip(*shortlists))
    meets_cutoff = approx_scores >= top_scores[query_idx, 0] - tolerance[query_idx]
    query_idx = query_idx[meets_cutoff]
    vector_idx = vector_idx[meets_cutoff]

    scores = np.zeros(len(vector_idx))
    for query_components, vector_components in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_components[query_idx] * vector_components[vector_idx]
    order = np.lexsort((vector_ids[vector_idx], -scores, query_idx))
    positions = np.arange(len(order))
    top_k = order[
        positions - np.maximum.accumulate(positions * run_start_mask(query_idx[order]))
        < k
    ]
    hits = {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": vector_ids[vector_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.record_batch(hits), vector_idx[top_k]
