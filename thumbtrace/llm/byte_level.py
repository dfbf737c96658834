"""Helpers for loading byte-level BPE tokenizers and splitting text into fragments that tokenize independently.

The pre-tokenizer regex never joins a character to following whitespace, or a letter to a period or comma. Text can
therefore be split at those positions and each distinct fragment tokenized once. In prose, about 90% are duplicates.
"""

import codecs
import json
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from thumbtrace.llm.words import to_binary_array, to_byte_buffer
from thumbtrace.sources.filesystem import StoragePath

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Byte-level vocabularies map printable bytes to their Latin-1 characters, and the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a `tokenizers` file as JSON text. Raise unless it is plain byte-level BPE, for which splitting is exact."""
    text = StoragePath(spark, path).read_text()
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(map(_is_unsupported_token, config["added_tokens"]))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def _is_unsupported_token(token: dict) -> bool:
    """Return whether an added token could span a fragment boundary or match inside a word."""
    has_boundary_rules = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        has_boundary_rules
        or token["content"].isalpha()
        or not set(token["content"]).isdisjoint(" \n.,")
    )


@dataclass(frozen=True)
class Fragments:
    """Dictionary-encoded fragments. Text `t` consists of `distinct[codes[bounds[t]:bounds[t + 1]]]`."""

    distinct: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def split_fragments(texts: pa.Array) -> Fragments:
    """Split a chunk of texts into fragments, treating nulls as empty strings."""
    data, byte_bounds = to_byte_buffer(texts)
    padded = np.concatenate((np.zeros(3, np.uint8), data))
    lag1 = padded[2:-1]
    lag2 = padded[1:-2]
    lag3 = padded[:-3]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_space = (lag1 <= 0x20) | (lag2 == 0xC2) | ((lag3 >= 0xE1) & (lag3 <= 0xE3))
    is_boundary = np.append(
        ((data == ord(" ")) | (data == ord("\n"))) & ~after_space, True
    )
    punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_indices] = _IS_LETTER[lag1[punctuation_indices]]
    is_boundary[byte_bounds] = True
    starts = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, starts).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return Fragments(
        distinct, encoded.indices.to_numpy(), np.searchsorted(starts, byte_bounds)
    )


def single_word_symbols(fragment: str) -> str | None:
    """Return the byte-level symbols if the fragment is an optional space plus letters (one pre-token), else None."""
    if fragment.removeprefix(" ").isalpha():
        return codecs.charmap_decode(fragment.encode(), "strict", _SYMBOLS)[0]
    return None


class FragmentCache(dict):
    """Bounded per-task cache that memoizes `compute` on each fragment's decoded text. Long fragments are not cached."""

    _ENTRIES = 300_000
    _LONGEST = 64

    def __init__(self, compute: Callable[[str], object]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, fragment: bytes) -> object:
        value = self._compute(fragment.decode(errors="replace"))
        if len(self) >= self._ENTRIES:
            self.clear()
        if len(fragment) <= self._LONGEST:
            self[fragment] = value
        return value
