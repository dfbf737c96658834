"""Substring deduplication: use recompression symbols to find and remove spans that occur in an earlier document.

1. Recompress each text and emit its long symbols and anchors. A window's anchor is the highest symbol determined by
   the window's own words alone, so equal windows have equal anchors, and adjacent windows usually share one.
2. If a long symbol also occurs in an earlier document, every window inside it is a proven duplicate.
3. Of the remaining windows, only those with a shared anchor are candidates. They are compared by 128-bit fingerprint.

Before each shuffle, a task resolves duplicates locally, both within a chunk of documents and against a cache of keys
from earlier chunks. Only the first occurrence is compared across tasks, which limits skew: a span found in a third of
all documents adds one row per task to that comparison. Each task sorts its documents first, so a retry emits the same
rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    isnotnull,
    lead,
    struct,
    when,
)

from thumbtrace.llm.arrays import (
    Batches,
    lengths_to_bounds,
    run_start_mask,
    coverage_mask,
    chunk_batches,
    to_list_array,
    parent_indices,
    to_struct_array,
    chunked_text_udf,
)
from thumbtrace.llm.frames import (
    Checkpoints,
    nest_columns,
    deduplicate_by_id,
    unnest_columns,
)
from thumbtrace.llm.recompression import Symbols, recompress
from thumbtrace.llm.words import (
    SPLIT_ON_WHITESPACE,
    SpanHashes,
    TokenizedTexts,
    to_binary_array,
)

# Minimum length of a long symbol, in multiples of the window size. Affects how work is divided, not the result.
_LONG_WINDOWS = 3
_CACHE_SLOTS = 1 << 19

_SYMBOLS_SCHEMA = "name long, first int, size int, doc_id long, check long, salt long, settled boolean, proves boolean"
_WINDOWS_SCHEMA = "name long, check long, doc_id long, salt long, places array<int>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_duplicate_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each `text` every span of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, and spans are matched against the original input. The
    remaining text keeps its spacing. Adds `n_words`, `n_removed` and `removed`, the zero-based ranges of removed words.

    A null text stays null and has no words. A text that is shorter than the window, or that only repeats itself, is
    unchanged. Rows with a null `doc_id` are dropped, and duplicate ids resolve to the row with the greatest text. Other
    columns are preserved unless they share a name with an output column. Empty input gives an empty result.
    """
    checkpoints = Checkpoints(documents.sparkSession)
    documents = deduplicate_by_id(documents, "doc_id", "text")
    texts = documents.select(col("doc_id").cast("long"), "text")
    shared = checkpoints.keep(_find_shared_symbols(texts, window))
    confirmed = checkpoints.keep(
        _find_duplicate_windows(texts.join(shared, "doc_id"), window)
    )

    def remove_spans(
        chunk: pa.Array, proven: pa.Array, positions: pa.Array
    ) -> pa.Array:
        return _remove_spans(chunk, proven, positions, window)

    annotated = nest_columns(documents, doc_id=col("doc_id").cast("long"))
    annotated = annotated.join(
        shared.select("doc_id", "proven"), "doc_id", "left"
    ).join(confirmed, "doc_id", "left")
    deduplicated = annotated.select(
        "row",
        chunked_text_udf(remove_spans, _RESULT_SCHEMA)(
            "row.text", "proven", "places"
        ).alias("cut"),
    )
    return unnest_columns(
        deduplicated,
        **{
            name: col("cut")[name] for name in deduplicated.schema["cut"].dataType.names
        },
    )


def _in_other_document(offset: int) -> Column:
    """Return whether the row's key also occurs in an earlier (`offset` -1) or later (`offset` 1) document."""
    return (
        lead("doc_id", offset)
        .over(Window.partitionBy("name", "check", "salt").orderBy("doc_id"))
        .isNotNull()
    )


def _find_shared_symbols(texts: DataFrame, window: int) -> DataFrame:
    """Return the ranges of known duplicate (`proven`) and candidate (`suspected`) windows for each `doc_id`."""

    def extract_symbols(batches: Batches) -> Batches:
        for chunk in _iter_chunks(batches, window):
            yield from chunk.symbol_rows()

    is_shared = (
        col("settled")
        | _in_other_document(-1)
        | (~col("proves") & _in_other_document(1))
    )
    symbols = texts.sortWithinPartitions("doc_id").mapInArrow(
        extract_symbols, _SYMBOLS_SCHEMA
    )
    shared = symbols.withColumn("shared", is_shared).filter("shared")
    window_range = struct("first", "size")
    return shared.groupBy("doc_id").agg(
        collect_list(when(col("proves"), window_range)).alias("proven"),
        collect_list(when(~col("proves"), window_range)).alias("suspected"),
    )


def _find_duplicate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return, per `doc_id`, the positions (`places`) of candidate windows that also occur in an earlier document."""

    def fingerprint_windows(batches: Batches) -> Batches:
        return (chunk.window_rows() for chunk in _iter_chunks(batches, window))

    windows = candidates.sortWithinPartitions("doc_id").mapInArrow(
        fingerprint_windows, _WINDOWS_SCHEMA
    )
    duplicates = windows.withColumn(
        "repeated", isnotnull("salt") | _in_other_document(-1)
    ).filter("repeated")
    return duplicates.groupBy("doc_id").agg(
        flatten(collect_list("places")).alias("places")
    )


class _DuplicateKeyCache:
    """Fixed-size, direct-mapped cache of the duplicate keys seen in a task. An evicted key is simply emitted again."""

    def __init__(self) -> None:
        # Initialize each slot with a name that maps to a different slot, so empty slots never match.
        self._names = ~np.arange(_CACHE_SLOTS, dtype=np.uint64)
        self._checks = np.zeros(_CACHE_SLOTS, np.uint64)

    def recall(
        self, names: np.ndarray, checksums: np.ndarray, is_repeated: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the keys cached by earlier chunks, and cache the keys that repeat in this chunk."""
        slots = (names & (_CACHE_SLOTS - 1)).view(np.int64)
        is_cached = (self._names[slots] == names) & (self._checks[slots] == checksums)
        self._names[slots[is_repeated]], self._checks[slots[is_repeated]] = (
            names[is_repeated],
            checksums[is_repeated],
        )
        return is_cached


class _Chunk:
    """A batch of documents sorted by id. Positions are chunk-wide word offsets; a window is identified by its start."""

    def __init__(
        self, rows: pa.RecordBatch, window: int, cache: _DuplicateKeyCache
    ) -> None:
        self._rows = rows
        self._window = window
        self._memory = cache
        words = TokenizedTexts.split(self._rows["text"], SPLIT_ON_WHITESPACE)
        self._words = words.hashes()
        self._bounds = words.bounds
        self._document_at = parent_indices(words.bounds)
        self._spans = SpanHashes(self._words)

    def symbol_rows(self) -> Batches:
        """Yield the anchors and long symbols, each with the range of windows it covers."""
        positions = np.arange(len(self._words))
        window_starts = np.flatnonzero(
            positions + self._window <= self._bounds[self._document_at + 1]
        )
        if not len(window_starts):
            return
        context_size = self._window // 2 + 1
        heights = np.zeros(len(positions), np.uint64)
        long_symbols = []
        for height, symbols in enumerate(recompress(self._words, self._bounds), 1):
            fits_context = (
                symbols.reach_ends - symbols.reach_starts <= context_size
            ) & (symbols.reach_starts >= 0)
            heights[symbols.reach_starts[fits_context]] = height
            long_symbols.append(
                symbols.take(
                    np.flatnonzero(
                        symbols.ends - symbols.starts >= _LONG_WINDOWS * self._window
                    )
                )
            )
        yield self._anchor_rows(window_starts, heights, context_size)
        if long_symbols:
            yield self._proof_rows(Symbols(*map(np.concatenate, zip(*long_symbols))))

    def _anchor_rows(
        self, window_starts: np.ndarray, heights: np.ndarray, context_size: int
    ) -> pa.RecordBatch:
        """Build the anchor rows, each keyed by the hash of the `context_size` words that determine the anchor.

        Ties in height are broken by that hash, then by leftmost position.
        """
        positions = np.arange(len(heights) - context_size + 1)
        names = self._spans.of(positions, positions + context_size)
        ranks = (
            heights[positions] << 52 | names >> 44 << 32 | ~positions.astype(np.uint32)
        )
        anchors = ~_sliding_maximum(ranks, self._window - context_size + 1)[
            window_starts
        ].astype(np.uint32)
        run_starts = np.flatnonzero(run_start_mask(anchors))
        names = names[anchors[run_starts]]
        checksums = np.zeros(len(run_starts), np.uint64)
        first_indices = _first_occurrences(names, checksums)
        seen_before = first_indices != np.arange(len(run_starts))
        is_repeated = np.bincount(first_indices)[first_indices] > 1
        is_cached = self._memory.recall(names, checksums, is_repeated)
        seen_before = seen_before | is_cached
        is_repeated = is_repeated | is_cached
        sizes = np.diff(run_starts, append=len(window_starts))
        return self._symbol_batch(
            names,
            checksums,
            window_starts[run_starts],
            sizes,
            seen_before,
            settled=is_repeated,
            proves=False,
        )

    def _proof_rows(self, symbols: Symbols) -> pa.RecordBatch:
        symbols = symbols.take(np.argsort(symbols.starts, kind="stable"))
        checksums = self._spans.of(symbols.starts, symbols.ends)
        first_indices = _first_occurrences(symbols.names, checksums)
        doc_indices = self._document_at[symbols.starts]
        seen_before = doc_indices != doc_indices[first_indices]
        seen_before |= self._memory.recall(symbols.names, checksums, seen_before)
        emit_indices = np.flatnonzero(
            seen_before | (first_indices == np.arange(len(first_indices)))
        )
        symbols = symbols.take(emit_indices)
        checksums = checksums[emit_indices]
        seen_before = seen_before[emit_indices]
        sizes = symbols.ends - symbols.starts - self._window + 1
        return self._symbol_batch(
            symbols.names,
            checksums,
            symbols.starts,
            sizes,
            seen_before,
            settled=seen_before,
            proves=True,
        )

    def _symbol_batch(
        self, names, checksums, positions, sizes, seen_before, settled, proves: bool
    ) -> pa.RecordBatch:
        doc_ids, salts = self._ids_and_salts(positions, seen_before)
        return pa.record_batch(
            {
                "name": names.view(np.int64),
                "first": self._within_document(positions),
                "size": sizes.astype(np.int32),
                "doc_id": doc_ids,
                "check": checksums.view(np.int64),
                "salt": salts,
                "settled": settled,
                "proves": np.full(len(positions), proves),
            }
        )

    def window_rows(self) -> pa.RecordBatch:
        """Return one row per document and distinct unproven candidate window, with its positions in that document."""
        is_candidate, is_proven = (
            _range_mask(self._rows[name], self._bounds)
            for name in ("suspected", "proven")
        )
        positions = np.flatnonzero(is_candidate & ~is_proven)
        names = self._spans.of(positions, positions + self._window)
        order = np.argsort(names, kind="stable")
        names, positions = names[order], positions[order]
        checksums = SpanHashes(self._words, seed=1).of(
            positions, positions + self._window
        )
        run_starts = np.flatnonzero(
            run_start_mask(names, checksums, self._document_at[positions])
        )
        seen_before = ~run_start_mask(names, checksums)[run_starts]
        seen_before |= self._memory.recall(
            names[run_starts], checksums[run_starts], seen_before
        )
        doc_ids, salts = self._ids_and_salts(positions[run_starts], seen_before)
        return pa.record_batch(
            {
                "name": names[run_starts].view(np.int64),
                "check": checksums[run_starts].view(np.int64),
                "doc_id": doc_ids,
                "salt": salts,
                "places": to_list_array(
                    self._within_document(positions),
                    np.append(run_starts, len(positions)),
                ),
            }
        )

    def _ids_and_salts(
        self, positions: np.ndarray, seen_before: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the document id and salt for each position.

        A key already seen in this task needs no match after the shuffle, so it is salted with the id to avoid skew.
        """
        doc_ids = self._rows["doc_id"].to_numpy()[self._document_at[positions]]
        return doc_ids, pa.array(doc_ids, mask=~seen_before)

    def _within_document(self, positions: np.ndarray) -> np.ndarray:
        return (positions - self._bounds[self._document_at[positions]]).astype(np.int32)


def _iter_chunks(batches: Batches, window: int) -> Iterator[_Chunk]:
    """Iterate over a task's chunks, which all share one duplicate key cache."""
    cache = _DuplicateKeyCache()
    return (_Chunk(rows, window, cache) for rows in chunk_batches(batches))


def _sliding_maximum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.maximum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _first_occurrences(names: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first element with the same name and checksum."""
    order = np.lexsort((checksums, names))
    is_run_start = run_start_mask(names[order], checksums[order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
    return first_indices


def _range_mask(ranges: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the chunk positions that fall within their document's window ranges."""
    flat = ranges.flatten()
    starts = (
        bounds[pc.list_parent_indices(ranges).to_numpy()]
        + flat.field("first").to_numpy()
    )
    return coverage_mask(bounds[-1], starts, starts + flat.field("size").to_numpy())


def _remove_spans(
    texts: pa.Array, proven: pa.ListArray, positions: pa.ListArray, window: int
) -> pa.StructArray:
    words = TokenizedTexts.split(texts, SPLIT_ON_WHITESPACE)
    is_duplicate = _range_mask(proven, words.bounds)
    is_duplicate[
        words.bounds[pc.list_parent_indices(positions).to_numpy()]
        + positions.flatten().to_numpy()
    ] = True
    duplicates = np.flatnonzero(is_duplicate)
    doc_indices = np.searchsorted(words.bounds, duplicates, side="right") - 1

    is_span_start = run_start_mask(doc_indices) | (
        np.diff(duplicates, prepend=0) > window
    )
    starts = duplicates[is_span_start]
    ends = duplicates[np.roll(is_span_start, -1)] + window
    doc_indices = doc_indices[is_span_start]
    range_bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    # Remove each span together with its trailing whitespace.
    start_bytes = words.starts[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.byte_bounds[doc_indices + 1],
    )
    retained_bytes = words.data[~coverage_mask(len(words.data), start_bytes, end_bytes)]
    retained_texts = to_binary_array(
        retained_bytes,
        words.byte_bounds - lengths_to_bounds(end_bytes - start_bytes)[range_bounds],
    )
    doc_offsets = words.bounds[doc_indices]
    return to_struct_array(
        text=pc.if_else(
            texts.is_valid(), retained_texts.cast(pa.string(), safe=False), None
        ),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_bounds(ends - starts)[range_bounds]),
        removed=to_list_array(
            to_struct_array(start=starts - doc_offsets, end=ends - doc_offsets),
            range_bounds,
        ),
    )
