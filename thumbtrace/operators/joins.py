"""Lookup joins optimized for skewed keys and large tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull, lit, xxhash64

# Size of the `bloom_prefilter` bitmap, in 64-bit words.
_BITMAP_WORDS = 2**19


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a DataFrame with arbitrarily skewed keys to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle, which a table just grouped by the
    join key does not. Adding the key's hash to the join keys forces that shuffle.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter `df`, a table grouped by `keys`, to the keys present in `keys_df`.

    Intended for micro-batches. When `keys_df` is small enough to broadcast, Spark pushes the semi join below the
    aggregation, so the large table is scanned but not shuffled. With two full tables it only adds an extra join.
    """
    return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of `df` whose key occurs in `keys_df`, plus some false positives, without shuffling `df`.

    Use before an exact join when `keys_df` may be too large to broadcast. Only a fixed-size bitmap of key hashes is
    broadcast, so more keys mean more false positives for the exact join to drop.
    """
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 6), {_BITMAP_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = (
        keys_df.filter(isnotnull(key))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def with_key_exists(
    df: DataFrame, distinct_keys: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `distinct_keys`."""
    joined = skew_safe_join(
        df, distinct_keys.withColumn(output_column, lit(True)), *distinct_keys.columns
    )
    return joined.withColumn(output_column, isnotnull(output_column))
