"""Random indexing word vectors (Kanerva, Kristofersson and Holst 2000) and document-level pooling.

Each word has a sparse random index vector derived from its hash. A word's vector is the sum of the index vectors of its
neighbours across the corpus, each rotated by its distance. Runs of punctuation also count as words.

Vectors are keyed by 64-bit word hash and stored in a table partitioned by hash into *shards*. Texts are batched into
*bundles*, and each bundle exchanges one packed row with each shard, so a word is shuffled once per bundle rather than
once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, md5, unhex

from thumbtrace.llm.arrays import (
    Batches,
    lengths_to_bounds,
    run_start_mask,
    chunk_batches,
    mix64,
)
from thumbtrace.llm.frames import Checkpoints, repartition_by
from thumbtrace.llm.words import ISOLATE_PUNCTUATION, TokenizedTexts

DIMENSIONS = 64
FEATURES = 2 * DIMENSIONS + 3
# Down-weight the mean and standard deviation features so they don't dominate the other three on small training sets.
FEATURE_WEIGHTS = np.append(np.full(2 * DIMENSIONS, 0.25), np.ones(3))

_CONTEXT_DISTANCES = (1, 2)
# Limits on what is held in memory at once: word vectors per document, and neighbour pairs per bundle.
_WORDS_AT_ONCE, _PAIRS_AT_ONCE = 4096, 1 << 16
# Start a new bundle once the current one reaches this size in bytes or this number of texts.
_BUNDLE_BYTES, _BUNDLE_TEXTS = 28 << 20, 30_000
_SHARDS_PER_TASK = 2
# Bundles are pooled in up to _WAVES sequential waves, so only one wave's shuffle files are on disk at a time.
_WAVES, _LEAST_WAVE_BYTES = 6, 48 << 20
_BUNDLES_SCHEMA = "bundle long, shard long, words binary, keys array<binary>, counts binary, ranks binary, by_rank binary"


@dataclass(frozen=True)
class WordVectors:
    """Vector table with one row per non-empty `shard`, holding its sorted word hashes (`words`) and context `sums`."""

    table: DataFrame
    shards: int


def learn_word_vectors(documents: DataFrame) -> WordVectors:
    """Learn a vector for each word in `text`. Sums are integers, so the result is independent of partitioning."""
    shards = _SHARDS_PER_TASK * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    schema = "shard long, words binary, sums binary"
    partial_sums = documents.select("text").mapInArrow(
        partial(_sum_contexts, shards), schema
    )
    totals = (
        repartition_by(partial_sums, "shard")
        .groupBy("shard")
        .applyInArrow(_merge_shard_sums, schema)
    )
    return WordVectors(Checkpoints(documents.sparkSession).keep(totals), shards)


def text_key() -> Column:
    """Return the MD5 digest of `text`, the join key for the output of `pool_texts`."""
    return unhex(md5(coalesce("text", lit(""))))


def pool_texts(
    documents: DataFrame,
    vectors: WordVectors,
    transform: Callable[[np.ndarray], pa.Array],
    return_type: str,
    checkpoints: Checkpoints | None = None,
) -> DataFrame:
    """Return one row per distinct `text`, with its `key` and `transform` applied to its features as `pooled`.

    Out-of-vocabulary words get the zero vector; all others are normalized to unit length. The result is stored in
    `checkpoints`, if given. The bundles hold a packed copy of all texts and are deleted as soon as pooling finishes.
    """

    def pool_bundle(rows):
        texts, responses = _split_cogrouped(rows, "sums")
        by_rank = _decompress_ints(texts["by_rank"][0])
        counts = _decompress_ints(texts["counts"][0])
        unit_vectors = np.empty((len(by_rank), DIMENSIONS), np.float32)
        offset = 0
        for compressed in responses.sort_by("shard")["sums"]:
            sums = _decompress_ints(compressed).reshape(-1, DIMENSIONS).astype(float)
            unit_vectors[offset : offset + len(sums)] = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), 1
            )
            offset += len(sums)
        features = pool_vectors(
            by_rank[_decompress_ints(texts["ranks"][0])],
            lengths_to_bounds(counts),
            unit_vectors,
        )
        return pa.table({"key": texts["keys"][0].values, "pooled": transform(features)})

    checkpoints = checkpoints or Checkpoints(documents.sparkSession)
    keyed = documents.select("text", text_key().alias("key"))
    bundles = keyed.mapInArrow(partial(_pack_bundles, vectors.shards), _BUNDLES_SCHEMA)
    with Checkpoints(documents.sparkSession) as temp_checkpoints:
        bundles, metrics = temp_checkpoints.keep_measured(
            bundles, size=F.sum(length("ranks"))
        )
        n_waves = min(_WAVES, 1 + (metrics["size"] or 0) // _LEAST_WAVE_BYTES)
        results = []
        for wave in range(n_waves):
            wave_bundles = bundles.filter(col("bundle") % n_waves == wave)
            requests = wave_bundles.filter("shard IS NOT NULL").select(
                "bundle", "shard", "words"
            )
            responses = _apply_cogrouped(
                requests,
                vectors.table,
                "shard",
                _lookup_vectors,
                "bundle long, shard long, sums binary",
            )
            texts = wave_bundles.filter("shard IS NULL").drop("words")
            pooled = _apply_cogrouped(
                texts,
                responses,
                "bundle",
                pool_bundle,
                f"key binary, pooled {return_type}",
            )
            results.append(checkpoints.keep(pooled))
    return (
        reduce(DataFrame.union, results)
        .groupBy("key")
        .agg(F.min("pooled").alias("pooled"))
    )


def pool_vectors(
    codes: np.ndarray, bounds: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Pool word vectors into `FEATURES` values per text. `codes` gives each word's row index in `vectors`.

    The features are the mean and standard deviation of the word vectors, their similarity at each of the two context
    distances (which detects repeated words), and the log word count. A text with no words gets all zeros.
    """
    lengths = np.diff(bounds)
    sums, sum_squares = np.zeros((2, len(lengths), DIMENSIONS))
    similarity = np.zeros((len(lengths), len(_CONTEXT_DISTANCES)))
    for text_index, (start, end) in enumerate(pairwise(bounds.tolist())):
        for offset in range(start, end, _WORDS_AT_ONCE):
            extended_block = vectors.take(
                codes[
                    offset : min(offset + _WORDS_AT_ONCE + _CONTEXT_DISTANCES[-1], end)
                ],
                axis=0,
            )
            block = extended_block[:_WORDS_AT_ONCE]
            sums[text_index] += np.einsum("ij->j", block)
            sum_squares[text_index] += np.einsum("ij,ij->j", block, block)
            for column, distance in enumerate(_CONTEXT_DISTANCES):
                shifted = extended_block[distance : distance + _WORDS_AT_ONCE]
                similarity[text_index, column] += np.einsum(
                    "ij,ij->", block[: len(shifted)], shifted
                )
    counts = np.maximum(lengths, 1)[:, None]
    means = sums / counts
    stddevs = np.sqrt(np.maximum(sum_squares / counts - means**2, 0))
    return np.column_stack(
        [means, stddevs, similarity / counts, np.log1p(lengths)]
    ).astype(np.float32)


@dataclass(frozen=True)
class _Bundle:
    """Dictionary-encoded texts. `codes` index the word hashes in `words`; `counts` holds each text's word count."""

    words: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    keys: list[bytes]

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> _Bundle:
        words = TokenizedTexts.split(chunk["text"], ISOLATE_PUNCTUATION)
        encoded = pa.array(words.hashes()).dictionary_encode()
        keys = chunk["key"].to_pylist() if "key" in chunk.schema.names else []
        return cls(
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy(),
            words.counts,
            keys,
        )

    @classmethod
    def merged(cls, parts: list[_Bundle]) -> _Bundle:
        words, inverse = np.unique(
            np.concatenate([part.words for part in parts]), return_inverse=True
        )
        inverse, starts = inverse.astype(np.int32), lengths_to_bounds(
            [len(part.words) for part in parts]
        )
        codes = np.concatenate(
            [inverse[start:][part.codes] for start, part in zip(starts, parts)]
        )
        counts = np.concatenate([part.counts for part in parts])
        return cls(words, codes, counts, [key for part in parts for key in part.keys])


def _iter_bundles(batches: Batches) -> Iterator[_Bundle]:
    parts, n_bytes, n_texts = [], 0, 0
    for chunk in chunk_batches(batches):
        parts.append(_Bundle.of(chunk))
        n_bytes = n_bytes + chunk.nbytes
        n_texts = n_texts + len(chunk)
        if n_bytes >= _BUNDLE_BYTES or n_texts >= _BUNDLE_TEXTS:
            bundle = _Bundle.merged(parts)
            parts = []
            n_bytes = 0
            n_texts = 0
            yield bundle
    if parts:
        yield _Bundle.merged(parts)


def _split_by_shard(words: np.ndarray, shards: int) -> tuple[np.ndarray, list[slice]]:
    """Partition sorted word hashes by shard, returning the id and slice of each non-empty shard."""
    shard_ids = ((words >> 32) * np.uint64(shards) >> 32).view(np.int64)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    return shard_ids[starts], [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(words)])
    ]


def _sum_contexts(shards: int, batches: Batches) -> Batches:
    """Yield one batch of partial context sums per bundle. An index vector has +1 in one dimension and -1 in another."""
    for bundle in _iter_bundles(batches):
        sums, hashes = np.zeros((len(bundle.words), DIMENSIONS), np.int32), (
            mix64(bundle.words) >> 1
        ).view(np.int64)
        positive_dims = (hashes & (DIMENSIONS - 1)).astype(np.int16)
        negative_dims = (positive_dims + 1 + (hashes >> 32) % (DIMENSIONS - 1)).astype(
            np.int16
        )
        all_text_indices = np.repeat(
            np.arange(len(bundle.counts), dtype=np.int32), bundle.counts
        )
        for offset in range(0, len(bundle.codes), _PAIRS_AT_ONCE):
            for distance in _CONTEXT_DISTANCES:
                span = slice(offset, offset + _PAIRS_AT_ONCE + distance)
                codes = bundle.codes[span].astype(np.int64)
                text_indices = all_text_indices[span]
                left = slice(None, -distance)
                right = slice(distance, None)
                row_offsets = codes * DIMENSIONS
                same_text = (text_indices[left] == text_indices[right]).astype(np.int32)
                for dims, update in (
                    (positive_dims[codes], np.add),
                    (negative_dims[codes], np.subtract),
                ):
                    for word, neighbour, shift in (
                        (left, right, distance),
                        (right, left, -distance),
                    ):
                        rotated_dims = (dims[neighbour] + shift) & (DIMENSIONS - 1)
                        update.at(
                            sums.ravel(), row_offsets[word] + rotated_dims, same_text
                        )
        shard_ids, slices = _split_by_shard(bundle.words, shards)
        if slices:
            words = [bundle.words[s].tobytes() for s in slices]
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "words": words,
                    "sums": [_compress_ints(sums[s]) for s in slices],
                }
            )


def _merge_shard_sums(rows):
    """Merge one shard's partial sums from all bundles into a single row of the vector table."""
    parts = [_decode_hashes(words) for words in rows["words"]]
    words = np.sort(np.concatenate(parts))
    words = words[run_start_mask(words)]
    sums = np.zeros((len(words), DIMENSIONS), np.int64)
    for part, compressed in zip(parts, rows["sums"]):
        sums[words.searchsorted(part)] += _decompress_ints(compressed).reshape(
            -1, DIMENSIONS
        )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "words": [words.tobytes()],
            "sums": [_compress_ints(sums)],
        }
    )


def _pack_bundles(shards: int, batches: Batches) -> Batches:
    """Serialize each bundle as one row of encoded texts, plus one row per shard listing the words to look up.

    Words in the texts are encoded by frequency rank, because small integers compress well.
    """
    partition_id = TaskContext.get().partitionId()
    for bundle_index, bundle in enumerate(_iter_bundles(batches)):
        by_rank = np.argsort(-np.bincount(bundle.codes), kind="stable").astype(np.int32)
        ranks = np.argsort(by_rank).astype(np.int32)[bundle.codes]
        texts = {
            "keys": bundle.keys,
            "counts": _compress_ints(bundle.counts),
            "ranks": _compress_ints(ranks),
            "by_rank": _compress_ints(by_rank),
        }
        shard_ids, slices = _split_by_shard(bundle.words, shards)
        columns = {
            # A prime multiplier spreads the first bundle of each partition across different waves.
            "bundle": [partition_id * (2**31 - 1) + bundle_index] * (1 + len(slices)),
            "shard": pa.array([None, *shard_ids.tolist()], pa.int64()),
            "words": pa.array(
                [None, *(bundle.words[s].tobytes() for s in slices)], pa.binary()
            ),
        }
        yield pa.record_batch(
            columns
            | {name: [value] + [None] * len(slices) for name, value in texts.items()}
        )


def _lookup_vectors(rows):
    """Look up the context sums that each bundle requests from one shard. Unknown words get zeros."""
    requests, shard_rows = _split_cogrouped(rows, "sums")
    words = (
        _decode_hashes(shard_rows["words"][0])
        if len(shard_rows)
        else np.zeros(1, np.uint64)
    )
    sums = (
        _decompress_ints(shard_rows["sums"][0]).reshape(-1, DIMENSIONS)
        if len(shard_rows)
        else np.zeros((1, DIMENSIONS), np.int8)
    )
    responses = []
    for requested_words in map(_decode_hashes, requests["words"]):
        indices = np.minimum(words.searchsorted(requested_words), len(words) - 1)
        requested_sums = sums[indices]
        requested_sums[words[indices] != requested_words] = 0
        responses.append(_compress_ints(requested_sums))
    return requests.select(["bundle", "shard"]).append_column(
        "sums", pa.array(responses, pa.binary())
    )


def _apply_cogrouped(
    rows: DataFrame, other_rows: DataFrame, key: str, func: Callable, schema: str
) -> DataFrame:
    combined = repartition_by(
        rows.unionByName(other_rows, allowMissingColumns=True), key
    )
    return combined.groupBy(key).applyInArrow(func, schema)


def _split_cogrouped(rows: pa.Table, column: str) -> tuple[pa.Table, pa.Table]:
    """Split `rows` into those where `column` is null and those where it is not."""
    return rows.filter(rows[column].is_null()), rows.filter(rows[column].is_valid())


def _decode_hashes(words: pa.Scalar) -> np.ndarray:
    return np.frombuffer(words.as_py(), np.uint64)


def _compress_ints(values: np.ndarray) -> bytes:
    """Losslessly compress signed integers with zstd. ZigZag encoding makes most of their high bytes zero."""
    zigzag = (
        ((values << 1) ^ (values >> (8 * values.itemsize - 1)))
        .ravel()
        .view(f"u{values.itemsize}")
    )
    width = np.min_scalar_type(zigzag.max(initial=0)).itemsize
    planes = np.ascontiguousarray(
        zigzag.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    ).tobytes()
    return (
        bytes([width])
        + len(planes).to_bytes(8)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def _decompress_ints(compressed: pa.Scalar) -> np.ndarray:
    data = compressed.as_py()
    width, size = data[0], int.from_bytes(data[1:9])
    planes = np.frombuffer(
        pa.decompress(data[9:], size, "zstd", asbytes=True), np.uint8
    ).reshape(width, size // width)
    zigzag = np.stack(list(planes), axis=1).ravel().view(f"<u{width}")
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(f"i{width}")
