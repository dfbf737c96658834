"""Vectorized word tokenization over the UTF-8 bytes of a chunk of texts. Null texts are treated as empty."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from thumbtrace.llm.arrays import lengths_to_bounds, mix64


def _byte_classes(punctuation: int) -> np.ndarray:
    classes = np.ones(256, np.uint8)
    classes[list(string.punctuation.encode())] = punctuation
    classes[list(string.whitespace.encode())] = 0
    return classes


# Tokenization modes. A word is a maximal run of bytes of the same class, and class 0 marks delimiters.
SPLIT_ON_WHITESPACE = _byte_classes(punctuation=1)
DROP_PUNCTUATION = _byte_classes(punctuation=0)
ISOLATE_PUNCTUATION = _byte_classes(punctuation=2)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap a ragged byte array as an Arrow binary array without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words. Word `i` is `data[starts[i]:ends[i]]`; text `t` spans words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    byte_bounds: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_classes: np.ndarray) -> TokenizedTexts:
        data, byte_bounds = to_byte_buffer(texts)
        classes = byte_classes.take(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[byte_bounds] = True
        in_word = classes > 0
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            data,
            byte_bounds,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, byte_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words as bytes and each word's dictionary index."""
        encoded = to_binary_array(
            self.data[self.in_word], lengths_to_bounds(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocabulary, codes = self.dictionary()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[codes]


class SpanHashes:
    """Polynomial rolling hashes of word spans, computed in constant time per span."""

    _BASE = 0xD1342543DE82EF95

    def __init__(self, word_hashes: np.ndarray, seed: int = 0) -> None:
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            mix64(word_hashes, seed) * np.full(size, self._BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(size, pow(self._BASE, -1, 2**64), np.uint64).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each word span `[start, end)`."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])
