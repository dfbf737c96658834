"""Deduplicate to one row per key without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def max_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return each key's maximum tuple of the `order_by` columns, nulls lowest, and any `extra_aggs` over all its rows.

    Uses an aggregation instead of a window function, so each task shuffles only one row per key, even for hot keys.
    """
    aggregates = {"greatest": F.max(struct(*order_by)), **extra_aggs}
    aggregated = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.selectExpr(*keys, "greatest.*", *extra_aggs)
