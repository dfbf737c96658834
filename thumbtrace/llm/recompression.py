"""Recompression (Jez 2015): alternating rounds that compress runs of equal symbols and pairs of adjacent symbols.

A symbol's name is a hash of the symbols it replaces, and a hash of that name determines whether it is the left or right
side of a pair in a given round. Each task therefore builds part of one global grammar without shuffling a dictionary.
Equal substrings get equal symbols, except near their boundaries, where the result depends on the surrounding context.
Each symbol records the extent of that context as its *reach*.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from thumbtrace.llm.arrays import mix64


class Symbols(NamedTuple):
    """Grammar symbols, each covering the word range [`starts`, `ends`).

    A symbol is produced, in the same round, wherever the words of its context [`reach_starts`, `reach_ends`) occur.
    """

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    reach_starts: np.ndarray
    reach_ends: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column.take(indices) for column in self))


def recompress(words: np.ndarray, bounds: np.ndarray) -> Iterator[Symbols]:
    """Compress texts given as word hashes, yielding each round's new symbols until every text is a single symbol."""
    inside_text = np.ones(len(words) + 1, bool)
    inside_text[bounds] = False
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    for round_index in count():
        same_text = inside_text.take(level.starts[1:])
        if not same_text.any():
            return
        level, new_indices = (
            _compress_pairs(level, same_text, round_index)
            if round_index % 2
            else _compress_runs(level, same_text, words)
        )
        yield level.take(new_indices)


def _compress_runs(
    level: Symbols, same_text: np.ndarray, words: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    merge_mask = same_text & (level.names[:-1] == level.names[1:])
    # One mismatched word is enough to tell adjacent symbols apart. Otherwise the context must include the whole neighbour.
    first_words = words.take(level.starts)
    last_words = words.take(level.ends - 1)
    level = _extend_context(
        level,
        on_left=last_words[1:] == last_words[:-1],
        on_right=first_words[:-1] == first_words[1:],
    )
    level = level._replace(
        reach_starts=np.minimum(level.reach_starts, level.starts - 1),
        reach_ends=np.maximum(level.reach_ends, level.ends + 1),
    )
    return _merge_symbols(level, merge_mask)


def _compress_pairs(
    level: Symbols, same_text: np.ndarray, round_index: int
) -> tuple[Symbols, np.ndarray]:
    is_left = mix64(level.names, round_index).view(np.int64) < 0
    level = _extend_context(level, on_left=~is_left[1:], on_right=is_left[:-1])
    return _merge_symbols(level, same_text & is_left[:-1] & ~is_left[1:])


def _extend_context(
    level: Symbols, on_left: np.ndarray, on_right: np.ndarray
) -> Symbols:
    """Extend each symbol's context to include that of the neighbours it depends on.

    For each adjacent pair, `on_left` marks whether the right symbol depends on the left, and `on_right` the reverse.
    """
    reach_starts = level.reach_starts.copy()
    reach_ends = level.reach_ends.copy()
    left, right = slice(None, -1), slice(1, None)
    for target, neighbour, depends in ((right, left, on_left), (left, right, on_right)):
        reach_starts[target] -= depends * np.maximum(
            reach_starts[target] - level.reach_starts[neighbour], 0
        )
        reach_ends[target] += depends * np.maximum(
            level.reach_ends[neighbour] - reach_ends[target], 0
        )
    return level._replace(reach_starts=reach_starts, reach_ends=reach_ends)


def _merge_symbols(
    level: Symbols, merge_mask: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent symbols where `merge_mask` is set. Return the next level and the indices of its new symbols."""
    first_indices = np.flatnonzero(np.concatenate(([True], ~merge_mask)))
    sizes = np.diff(first_indices, append=len(level.names))
    merged = level.take(first_indices)
    new_indices = np.flatnonzero(sizes > 1)
    last_indices = first_indices[new_indices] + sizes[new_indices] - 1
    merged.names[new_indices] = mix64(
        mix64(mix64(merged.names[new_indices]) + sizes[new_indices].view(np.uint64))
        + level.names[last_indices]
    )
    merged.ends[new_indices] = level.ends[last_indices]
    source_indices = np.flatnonzero(merge_mask) + 1
    target_indices = source_indices - np.arange(1, len(source_indices) + 1)
    np.minimum.at(
        merged.reach_starts, target_indices, level.reach_starts[source_indices]
    )
    np.maximum.at(merged.reach_ends, target_indices, level.reach_ends[source_indices])
    return merged, new_indices
