"""Pack documents into training sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Pieces of equal length are interchangeable, so bins are planned from a histogram of lengths, which has at most
`capacity` entries regardless of corpus size. Spark then assigns the pieces of each length to the planned slots.
"""

import struct
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    when,
)
from tokenizers import Tokenizer

from thumbtrace.llm.arrays import (
    Batches,
    lengths_to_bounds,
    expand_lengths,
    chunk_batches,
)
from thumbtrace.llm.byte_level import (
    FragmentCache,
    single_word_symbols,
    split_fragments,
    read_tokenizer,
)
from thumbtrace.llm.frames import (
    Checkpoints,
    nest_columns,
    deduplicate_by_id,
    unnest_columns,
)
from thumbtrace.llm.words import to_binary_array, to_byte_buffer
from thumbtrace.operators.joins import skew_safe_join

ID_TYPE = np.dtype("<u4")

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return the pieces from `split_documents`, including their `ids`, with placements from `assign_sequences`.

    Token ids are checkpointed once and joined back at the end, which keeps them out of the ranking shuffle.
    """
    pieces = Checkpoints(documents.sparkSession).keep(
        split_documents(documents, tokenizer_path, capacity, end_id)
    )
    placements = assign_sequences(pieces.select("doc_id", "piece", "length"), capacity)
    return pieces.join(placements.drop("length"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by `sequence_id` into its `ids` and the pieces' `doc_ids` and `offsets`."""
    parts = array_sort(collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
        "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        token_ids,
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def split_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of `capacity` tokens; only the first may be shorter.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian unsigned 32-bit integers). A null or empty
    text yields one piece containing only `end_id`. Rows with a null `doc_id` are dropped, and duplicate ids resolve to
    the greatest text. Other columns are ignored, and empty input gives an empty result.
    """
    texts = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    splitter = _DocumentSplitter(
        read_tokenizer(documents.sparkSession, tokenizer_path), capacity, end_id
    )
    return texts.mapInArrow(
        splitter.cut_into_pieces,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a unique (`doc_id`, `piece`) and a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in a deterministic order
    derived from their keys, so the result does not depend on the partitioning.
    """
    pieces = Checkpoints(pieces.sparkSession).keep(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    # Each run of identical bins leaves one of its lengths with fewer than half its pieces and fewer than `capacity`.
    # The plan therefore has at most about `capacity * log(capacity)` runs and is small enough to broadcast.
    plan = np.array(list(_plan_placements(length_counts, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, plan.T)))
    )
    assigned = (
        _rank_pieces(pieces, length_counts)
        .join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return unnest_columns(
        assigned,
        sequence_id=expr("first_sequence + (rank - first_rank) div copies"),
        offset=expr("first_offset + (rank - first_rank) % copies * length"),
    )


def plan_bins(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern (piece counts by length) and the number of bins that use it.

    A pattern holds the longest remaining piece plus the combination that best fills the rest of the bin. It stays
    optimal while enough of its pieces remain, so it is repeated without another search.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + _best_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        num_bins = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        remaining.subtract(
            {length: copies * num_bins for length, copies in pattern.items()}
        )
        yield pattern, num_bins


def _best_subset_sum(length_counts: Counter, max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum not exceeding `max_sum`.

    Bit `s` of the `reachable` bitset is set if some subset sums to `s`. Lengths are tried longest first, and the search
    stops at an exact fit, which saves short pieces for later gaps.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    history = []
    for length, count in length_counts.items():
        for _ in range(min(count, max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & sum_mask
        if reachable >> max_sum:
            break
    subset = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining_sum & 1:
            subset[length] += 1
            remaining_sum -= length
    return subset


def _plan_placements(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_COLUMNS` rows that map each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * num_bins, copies, sequence_id, offset
            next_rank[length] += copies * num_bins
            offset += copies * length
        sequence_id += num_bins


def _rank_pieces(pieces: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting them into sqrt(n) buckets of about sqrt(n) rows to avoid skew."""
    salt_counts = ", ".join(
        str(isqrt(length_counts.get(length, 1)))
        for length in range(max(length_counts, default=0) + 1)
    )
    salt = expr(f"pmod(xxhash64(doc_id, piece), array({salt_counts})[length])")
    salted = nest_columns(pieces, length=col("length"), lane=salt)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("ahead"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = skew_safe_join(
        salted.withColumn("in_lane", local_rank),
        bucket_offsets,
        "length",
        "lane",
        how="inner",
    )
    return ranked.withColumn("rank", col("ahead") + col("in_lane"))


class _DocumentSplitter:
    """Tokenizes and splits documents. The tokenizer is serialized as JSON and loaded lazily in each task."""

    def __init__(self, tokenizer_json: str, capacity: int, end_id: int) -> None:
        self._tokenizer_json = tokenizer_json
        self._capacity = capacity
        self._end_id = end_id

    @cached_property
    def _ids(self) -> FragmentCache:
        tokenizer = Tokenizer.from_str(self._tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize_word = tokenizer.model.tokenize

        def encode(fragment: str) -> bytes:
            if word := single_word_symbols(fragment):
                token_ids = [token.id for token in tokenize_word(word)]
            else:
                token_ids = tokenizer.encode(fragment, add_special_tokens=False).ids
            return struct.pack(f"<{len(token_ids)}I", *token_ids)

        return FragmentCache(encode)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all token ids and the token count of each text."""
        fragments = split_fragments(texts)
        encoded = [
            *map(self._ids.__getitem__, fragments.distinct),
            np.array(self._end_id, ID_TYPE).tobytes(),
        ]
        codes = np.insert(fragments.codes, fragments.bounds[1:], len(encoded) - 1)
        token_bytes, fragment_bounds = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(codes)
        )
        return (
            token_bytes,
            np.diff(fragment_bounds[fragments.bounds + np.arange(len(texts) + 1)])
            // ID_TYPE.itemsize,
        )

    def cut_into_pieces(self, batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            token_bytes, token_counts = self._tokenize(chunk["text"])
            doc_idx, piece_idx = expand_lengths(-(-token_counts // self._capacity))
            ends = (
                (token_counts[doc_idx] - 1) % self._capacity
                + 1
                + piece_idx * self._capacity
            )
            starts = np.maximum(ends - self._capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(
                        token_bytes, lengths_to_bounds(ends - starts) * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )
