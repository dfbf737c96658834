"""Join documents to a subset of their IDs without shuffling the text of all the other documents.

The IDs are hashed into a broadcast bitmap (a single-hash Bloom filter) of at most 2**20 64-bit words. A row whose bit
is unset cannot match. A fuller bitmap passes more false positives to the exact join but does not change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

_BITMAP_WORDS = 1 << 20


def approx_semi_join(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` occurs in `ids`, possibly with false positives."""
    return _bitmap_join(df, ids, key, "left_semi")


def approx_anti_join(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows that `approx_semi_join` filters out."""
    return _bitmap_join(df, ids, key, "left_anti")


def exact_anti_join(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose `key` does not occur in `ids`."""
    false_positives = approx_semi_join(df, ids, key).join(
        ids, df[key] == ids[key], "left_anti"
    )
    return approx_anti_join(df, ids, key).union(false_positives)


def _bitmap_join(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    id_word, id_bit = _word_and_bit(col(key))
    bitmap = ids.groupBy(id_word.alias("word")).agg(bit_or(id_bit).alias("bits"))
    word, bit = _word_and_bit(df[key])
    return df.join(
        broadcast(bitmap),
        (word == bitmap["word"]) & (bit.bitwiseAND(bitmap["bits"]) != 0),
        how,
    )


def _word_and_bit(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key.cast("string"))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    return key_hash.bitwiseAND(_BITMAP_WORDS - 1), bit
