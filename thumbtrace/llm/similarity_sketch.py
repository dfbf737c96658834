"""Shingle sets with fast similarity sketching (Dahlgaard, Knudsen and Thorup 2017) and exact Jaccard comparison."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thumbtrace.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    expand_lengths,
    mix64,
    parent_indices,
)
from thumbtrace.llm.words import SPLIT_ON_WHITESPACE, SpanHashes, TokenizedTexts

_EMPTY = np.iinfo(np.uint64).max
# Number of shingles per block of the matrix multiplication used to compare sets.
_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Sets of distinct 64-bit shingle hashes, where set `s` is `shingles[bounds[s]:bounds[s + 1]]`."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingles of `shingle_words` words after ASCII lowercasing. A shorter, non-empty text is one shingle."""
        words = TokenizedTexts.split(pc.ascii_lower(texts), SPLIT_ON_WHITESPACE)
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        doc_indices, offsets = expand_lengths(counts)
        starts = words.bounds[doc_indices] + offsets
        shingles = SpanHashes(words.hashes()).of(starts, starts + widths[doc_indices])
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles, doc_indices)
        return cls(shingles[distinct_mask], lengths_to_bounds(distinct_mask)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return np.diff(
            lengths_to_bounds(mix64(self.shingles, -1 - seed).view(np.int64))[
                self.bounds
            ]
        )

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return a row of `n_bins` values per set. Two rows match in a bin with probability equal to Jaccard similarity.

        Each round assigns every shingle to a bin, and each bin keeps its minimum value; earlier rounds produce smaller
        values. A set is complete once all its bins are filled, which takes one round for a large set. The first
        `n_bins` rounds choose the bin by hash. Each later round targets one bin, so even a single shingle fills them all.
        """
        sketches = np.full((len(self.sizes), n_bins), _EMPTY)
        shingles = self.shingles
        rows = parent_indices(self.bounds)
        has_empty_bins = self.sizes > 0
        for round_index in range(2 * n_bins):
            if not len(shingles):
                break
            hashes = mix64(shingles, round_index)
            bin_indices = (
                ((hashes & 0xFFFFFF) * n_bins >> 24).view(np.int64)
                if round_index < n_bins
                else round_index - n_bins
            )
            np.minimum.at(
                sketches.ravel(),
                rows * n_bins + bin_indices,
                hashes >> 24 | round_index << 40,
            )
            has_empty_bins[has_empty_bins] = (
                sketches[has_empty_bins].max(axis=1) == _EMPTY
            )
            is_active = has_empty_bins[rows]
            shingles = shingles[is_active]
            rows = rows[is_active]
        return sketches

    def links(self, threshold_percent: int) -> np.ndarray:
        """Return a matrix marking the pairs of different sets with Jaccard similarity of at least `threshold_percent`%."""
        order = np.argsort(self.shingles)
        is_run_start = run_start_mask(self.shingles[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = parent_indices(self.bounds)[order][is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        intersection_sizes = np.zeros((len(self.sizes),) * 2)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(columns // _COLUMNS)), len(columns)]
        ):
            membership = np.zeros(
                (len(intersection_sizes), columns[end - 1] % _COLUMNS + 1), np.float32
            )
            membership[rows[start:end], columns[start:end] % _COLUMNS] = 1
            intersection_sizes += membership @ membership.T
        return (
            100 + threshold_percent
        ) * intersection_sizes >= threshold_percent * np.add.outer(
            self.sizes, self.sizes
        )


def band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of `band_width` bins into an LSH key. The band index is mixed in to keep bands distinct."""
    keys = np.arange(sketches.shape[1] // band_width, dtype=np.uint64)
    for offset in range(band_width):
        keys = mix64(keys) + sketches[:, offset::band_width]
    return keys.view(np.int64)
