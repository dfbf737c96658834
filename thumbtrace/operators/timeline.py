"""Running aggregates per key, ordered by event time.

These compute as-of lookups and cumulative counts with a sort, avoiding a time range join that would be quadratic in
the number of rows per key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_first, col

from thumbtrace.functions.times import MINUTE, period_start
from thumbtrace.operators.joins import skew_safe_join

# An aggregate function that can merge its own partial results, such as `sum`, `min` or `max`.
AggregateFn = Callable[[str], Column]


def with_running_aggregates(
    events: DataFrame, keys: Sequence[str], **agg_fns: AggregateFn
) -> DataFrame:
    """Replace each named column with its running aggregate per key, including events with the same timestamp.

    The `at` column holds the event time in microseconds. Keys and timestamps must not be null.
    """
    return skew_safe_join(
        events.drop(*agg_fns),
        running_aggregates_by_timestamp(events, keys, **agg_fns),
        *keys,
        "at",
        how="inner"
    )


def running_aggregates_by_timestamp(
    events: DataFrame,
    keys: Sequence[str],
    slice_micros: int = MINUTE,
    **agg_fns: AggregateFn
) -> DataFrame:
    """Return running aggregates, one row per key and distinct `at`, without sending all of a key's rows to one task.

    Events are split into time slices, each seeded with one carry-over row that aggregates all earlier slices. A window
    partition therefore holds either one slice's distinct timestamps or one row per slice. Both are bounded regardless
    of event volume.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    per_timestamp = (
        events.groupBy(*keys, "at")
        .agg(*agg_exprs)
        .withColumn("_slice", period_start(col("at"), slice_micros))
    )
    carryover_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        per_timestamp.groupBy(*keys, "_slice")
        .agg(*agg_exprs)
        .withColumns(_aggregate_over_window(carryover_window, agg_fns))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(asc_nulls_first("at"))
    return (
        per_timestamp.unionByName(carryover, allowMissingColumns=True)
        .withColumns(_aggregate_over_window(slice_window, agg_fns))
        .filter("at IS NOT NULL")
        .drop("_slice")
    )


def _aggregate_over_window(
    window: WindowSpec, agg_fns: dict[str, AggregateFn]
) -> dict[str, Column]:
    return {name: agg_fn(name).over(window) for name, agg_fn in agg_fns.items()}
