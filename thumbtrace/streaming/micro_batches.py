"""Helpers for processing each micro-batch of a stream with `foreachBatch`."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class MicroBatch(NamedTuple):
    """The rows and identifiers of one micro-batch.

    `label` is an idempotency key: it is stable when the batch is replayed after a failure and otherwise unique, even
    across queries restarted with a new checkpoint. Tables use it to skip a write they have already committed.
    """

    rows: DataFrame
    batch_id: int
    label: str


def start_micro_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every `trigger_seconds`. If None, process the available data and then stop."""
    sc = stream_df.sparkSession.sparkContext

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        if not query_id:
            raise RuntimeError(
                "the id of the streaming query is unknown, so a replayed batch could not be recognized"
            )
        process_batch(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    trigger = (
        {"availableNow": True}
        if trigger_seconds is None
        else {"processingTime": f"{trigger_seconds} seconds"}
    )
    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()
