"""Exact ranking for datasets too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, unix_micros

from thumbtrace.functions.times import HOUR, period_start
from thumbtrace.sources.scratch import Scratch


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scratch: Scratch,
    **conditions: Column
) -> DataFrame:
    """Add `place`, the 1-based row number within each key, and a running count for each of the `conditions`.

    Rows are range-partitioned, which spreads even a single key evenly. Each task counts within its own partition, offset
    by the totals of the preceding ones. The partitions are materialized because recomputing them could produce different
    boundaries. Keys must not be null.
    """
    conditions, partition_cols = {"place": lit(True), **conditions}, [*keys, "_range"]
    partitioned = scratch.keep(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(partition_cols).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    offset_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = totals.withColumns(
        {name: F.sum(name).over(offset_window) - col(name) for name in conditions}
    )
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = {
        name: col(name) + count_if(condition).over(running_window)
        for name, condition in conditions.items()
    }
    return partitioned.join(offsets, partition_cols).withColumns(counts).drop("_range")


def earliest_n_predicate(
    rows: DataFrame,
    time_col: str,
    id_col: str,
    limit: int,
    scratch: Scratch,
    row_count_bound: int | None = None,
) -> Column:
    """Return a predicate that selects the first `limit` of these rows, ordered by time and unique id.

    Hourly counts locate the hour that contains the cutoff, and only that hour is sorted. Unlike a sort with a limit,
    this preserves the partitioning of the selected rows. Counting is skipped if `row_count_bound`, an upper bound on
    the number of rows, is within the limit.
    """
    if limit == 0 or (row_count_bound is not None and row_count_bound <= limit):
        return lit(limit > 0)
    event_time = unix_micros(time_col)
    sort_keys = rows.select(
        period_start(event_time, HOUR).alias("hour"),
        event_time.alias("at"),
        col(id_col).alias("id"),
    )
    for hour, row_count in sorted(sort_keys.groupBy("hour").count().collect()):
        if row_count > limit:
            ranked = with_row_number(
                sort_keys.filter(col("hour") == hour), ["hour"], ["at", "id"], scratch
            )
            first_excluded = ranked.filter(col("place") == limit + 1).first()
            return (event_time < first_excluded.at) | (
                (event_time == first_excluded.at) & (col(id_col) < first_excluded.id)
            )
        limit -= row_count
    return lit(True)
