"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table.

Each value sets one bit in each of the eight words of a single block. Each block is a row, so the filter is built with
an aggregation and probed with a join, and never has to fit on one machine.
"""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from thumbtrace.operators.joins import skew_safe_join
from thumbtrace.schemas import BIGINT, schema

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# A block and its index take 72 bytes: under 3 bytes per value, with a false positive rate of about 1 in 2,500.
_VALUES_PER_BLOCK = 26

BLOOM_FILTER_SCHEMA = schema(
    block=BIGINT, block_count=BIGINT, **dict.fromkeys(_WORD_COLUMNS, BIGINT)
)


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of all values in `column`, sized by the row count."""
    block_count = max(1, ceil(df.count() / _VALUES_PER_BLOCK))
    words = [bit_or(_bit_mask(column, word)).alias(word) for word in _WORD_COLUMNS]
    blocks = df.groupBy(_block_index(column, block_count)).agg(*words)
    return blocks.withColumn("block_count", lit(block_count)).to(BLOOM_FILTER_SCHEMA)


def with_might_contain(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean column that is true for every value in the Bloom filter, with rare false positives."""
    first_block = bloom_filter.select("block_count").first()
    keyed = df.select(
        "*", _block_index(column, first_block.block_count if first_block else 1)
    )
    all_bits_set = reduce(
        and_,
        (col(word).bitwiseAND(_bit_mask(column, word)) != 0 for word in _WORD_COLUMNS),
    )
    return skew_safe_join(keyed, bloom_filter, "block").select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_column)
    )


def _block_index(column: str, block_count: int) -> Column:
    return pmod(xxhash64(column), lit(block_count)).alias("block")


def _bit_mask(column: str, word: str) -> Column:
    """Return the single-bit mask for `word`. Each word's bit position is a different 6-bit slice of a second hash."""
    return expr(
        f"shiftleft(1L, int(shiftright(xxhash64('bits', `{column}`), {6 * _WORD_COLUMNS.index(word)}) & 63))"
    )
