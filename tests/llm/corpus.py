"""Helpers for building small test corpora. All words, addresses and toxic terms are synthetic."""

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "é\u00a0中\u2028\U0001f642 İß",
    "x" * 70_000,
    "again " * 30_000,
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator(Random):
    """Random generator of synthetic text."""

    def words(self, count: int, vocab_size: int = 5000) -> list[str]:
        return [f"w{self.randrange(vocab_size)}" for _ in range(count)]

    def text(self, count: int, vocab_size: int = 5000) -> str:
        return " ".join(self.words(count, vocab_size))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for position in self.sample(range(len(words)), n_edits):
            words[position] = f"edit{self.randrange(10**9)}"
        return " ".join(words)


def fold(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, partitions: int = 3, **columns: list) -> DataFrame:
    """Create a DataFrame with integer ID columns and string text columns, even when it is empty."""

    def get_arrow_type(name: str) -> pa.DataType | None:
        if name.endswith("_id") or name == "label":
            return pa.int64()
        return pa.string() if name in ("text", "url", "html") else None

    arrays = {
        name: pa.array(values, get_arrow_type(name)) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(partitions)


def documents(
    spark: SparkSession, texts: list[str | None], **extra_columns: list
) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, doc_id=list(range(len(texts))), text=texts, **extra_columns)


def conflicting_columns(n_rows: int, *names: str) -> dict[str, list[str]]:
    """Return filler columns for `names` and for names that collide with the operators' internal columns."""
    return dict.fromkeys(
        ("row", "place", "count", "_key_hash", "a.b", *names), ["extra"] * n_rows
    )
