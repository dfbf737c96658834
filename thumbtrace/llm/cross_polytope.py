"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt 2015).

A unit vector is randomly rotated and hashed to the nearest signed axis. Three rounds of random sign flips and a fast
Hadamard transform approximate the rotation. Each table concatenates several such hashes into a bucket ID.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from thumbtrace.llm.arrays import expand_lengths, mix64


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A set of `tables` hash functions mapping vectors of size `dimensions` and norm <= `radius` to `bits` bits."""

    dimensions: int
    radius: float
    tables: int
    bits: int

    @property
    def axes(self) -> int:
        """The smallest power of two greater than `dimensions`, which leaves room for one extra component."""
        return 1 << self.dimensions.bit_length()

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each indexed vector in each table.

        Vectors are augmented to unit norm with an extra component that is zero for queries. A larger inner product
        with a query then means a smaller angle, regardless of the original norms (Neyshabur and Srebro 2015).
        """
        scaled = vectors / self.radius
        extra_component = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return self._nearest_buckets(np.column_stack([scaled, extra_component]), 1)[
            :, :, 0
        ]

    def probes(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` buckets per query and table that are most likely to contain neighbors, best first."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return self._nearest_buckets(
            queries / np.where(norms > 0, norms, 1), num_probes
        )

    def _nearest_buckets(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Find the top `k` buckets per vector and table by beam search over the polytopes.

        A bucket's score is a sum over its axes, so the best buckets extend the best prefixes. Pairing the i-th best
        prefix with the j-th best axis ranks at best i * j, so most pairs are pruned without being scored.
        """
        table_buckets = []
        for table in range(self.tables):
            buckets = np.full((len(unit_vectors), 1), table)
            scores = np.zeros((len(unit_vectors), 1), np.float32)
            for rotated in self._polytopes(unit_vectors, table):
                vertex_scores = np.hstack([rotated, -rotated])
                vertices = _top_k_indices(vertex_scores, k)
                prefix_ranks, vertex_ranks = expand_lengths(
                    np.minimum(
                        k // np.arange(1, buckets.shape[1] + 1), vertices.shape[1]
                    )
                )
                pair_scores = (
                    scores[:, prefix_ranks]
                    + np.take_along_axis(vertex_scores, vertices, 1)[:, vertex_ranks]
                )
                top_pairs = _top_k_indices(pair_scores, k)
                buckets = (
                    np.take_along_axis(buckets, prefix_ranks[top_pairs], 1)
                    * vertex_scores.shape[1]
                )
                buckets += np.take_along_axis(vertices, vertex_ranks[top_pairs], 1)
                scores = np.take_along_axis(pair_scores, top_pairs, 1)
            table_buckets.append(buckets)
        return np.stack(table_buckets, axis=1)

    def _polytopes(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated vectors for each polytope of a table. The last polytope may use only some of the axes."""
        bits_per_polytope = self.axes.bit_length()
        for remaining_bits in range(self.bits, 0, -bits_per_polytope):
            columns = np.zeros((self.axes, len(unit_vectors)), np.float32)
            columns[: unit_vectors.shape[1]] = unit_vectors.T
            random_ints = mix64(
                mix64(np.arange(3 * self.axes, dtype=np.uint64), table), remaining_bits
            ).view(np.int64)
            for signs in (
                np.where(random_ints < 0, -1, 1)
                .astype(np.float32)
                .reshape(3, self.axes, 1)
            ):
                columns = hadamard_transform(columns * signs)
            yield columns[: 1 << (min(remaining_bits, bits_per_polytope) - 1)].T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Its length n must be a power of 2."""
    size = len(columns)
    result = np.ascontiguousarray(columns * len(columns) ** -0.5)
    for level in range(size.bit_length() - 1):
        upper, lower = result.reshape(
            size >> (level + 1), 2, columns.shape[1] << level
        ).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values in each row, largest first. Ties go to the lowest index."""
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
