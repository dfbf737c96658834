"""Count BPE tokens without materializing them, as the number of initial symbols minus the number of merges."""

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from thumbtrace.llm.arrays import lengths_to_bounds, chunked_text_udf
from thumbtrace.llm.byte_level import (
    FragmentCache,
    single_word_symbols,
    split_fragments,
    read_tokenizer,
)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for the full `text`, in a single pass with no shuffle.

    Counts match the `tokenizers` library for a byte-level BPE file, with no special tokens added. A special token that
    appears in a text counts as one token. Null and empty texts count as 0. Every row is counted, including duplicates.
    Other columns are preserved unless they share a name with an output column. Empty input gives an empty result.
    """
    counter = _TokenCounter(read_tokenizer(documents.sparkSession, tokenizer_path))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return documents.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": chunked_text_udf(counter.count_texts, "long")("text"),
        }
    )


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the merges that byte-pair encoding applies to a word, in O(n log n).

    The symbols form a doubly linked list, with one empty sentinel terminating both ends. A heap orders adjacent pairs
    by rank, then position. Stale entries, whose symbols have changed and no longer match the stored rank, are skipped.
    """
    symbols = [*word, ""]
    next_indices = list(range(1, len(word) + 2))
    prev_indices = list(range(-1, len(word)))
    heap = [
        (rank, position)
        for position, rank in enumerate(map(ranks.get, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before = prev_indices[left]
        after = next_indices[right]
        next_indices[left], prev_indices[after] = after, left
        n_merges += 1
        if (rank := ranks.get((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := ranks.get((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class _TokenCounter:
    """Token counter that is serialized with only the tokenizer JSON. Each task builds its lookup tables on first use."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer_json = tokenizer_json

    @cached_property
    def _counts(self) -> FragmentCache:
        config = json.loads(self._tokenizer_json)
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        split_on_special_tokens = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

        def count_fragment_tokens(fragment: str) -> int:
            if word := single_word_symbols(fragment):
                return len(word) - count_merges(word, ranks)
            parts = split_on_special_tokens(fragment)
            n_tokens = len(parts) - 1
            for part in parts:
                for word, _ in pre_tokenize(part):
                    n_tokens += len(word) - count_merges(word, ranks)
            return n_tokens

        return FragmentCache(count_fragment_tokens)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        fragments = split_fragments(texts)
        counts = np.fromiter(
            map(self._counts.__getitem__, fragments.distinct), np.int64
        )
        return pa.array(
            np.diff(lengths_to_bounds(counts[fragments.codes])[fragments.bounds])
        )
