"""Array helpers for the work inside a task. A ragged array is flat values and `bounds`, one more than it has rows."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

# How much text a task works on at once. Its arrays take some fifty times as much.
CHUNK_BYTES = 1 << 20


def chunk_ranges(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `CHUNK_BYTES`."""
    starts = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = (np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1).tolist()
    return (
        slice(first, end)
        for first, end in pairwise([0, *cuts, len(texts)])
        if end > first
    )


def chunk_batches(batches: Batches) -> Batches:
    """The same rows, in batches with a bounded amount of `text`."""
    return (batch[rows] for batch in batches for rows in chunk_ranges(batch["text"]))


def chunked_text_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls `compute` on chunks of its arguments, the first of which is a text."""

    def by_chunk(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(*(column[rows] for column in columns))
                for rows in chunk_ranges(columns[0])
            ]
        )

    by_chunk.__name__ = compute.__name__
    # The results are repeatable. The mark only stops Spark from running the function again for a filter on them.
    return arrow_udf(by_chunk, returns).asNondeterministic()


def to_struct_array(**fields) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """A ragged array as a column of lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def rows_of(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists as a matrix. Short rows are filled with zeros, and long ones cut."""
    rows, places = expand_lengths(pc.list_value_length(lists).to_numpy())
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    fits = places < width
    matrix[rows[fits], places[fits]] = values[fits]
    return matrix


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of rows with these lengths, its row and its place in the row."""
    bounds = lengths_to_bounds(lengths)
    rows = parent_indices(bounds)
    return rows, np.arange(bounds[-1]) - bounds[rows]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first element, and wherever one of the columns differs from the element before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in one of the half-open ranges."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth[:-1], dtype=np.int32) > 0


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values, differently for each seed. The constants are those of SplitMix64."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
