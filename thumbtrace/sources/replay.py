"""Replay a stored table into a streaming job, one batch at a time, to simulate live input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from thumbtrace.sources.filesystem import StoragePath
from thumbtrace.sources.inputs import repartition_for_parallelism, stream_input
from thumbtrace.sources.scratch import CODEC

# Starts a streaming job when called as `start_job(stream, *job_args, trigger_seconds=...)`.
StartJob = Callable[..., StreamingQuery]


class StreamReplay:
    """Splits a table into numbered batches (`deliveries`), staged in `directory` until they are moved to `inbox`.

    Each batch is a directory with as many files as Spark writes for it, so its size is not limited by a single task.
    """

    def __init__(self, rows: DataFrame, batch_number: Column, directory: str) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        root = StoragePath(self._spark, directory)
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        batched_df = rows.withColumn("delivery", batch_number)
        batched_df.write.partitionBy("delivery").parquet(
            str(self._waiting), compression=CODEC
        )
        self._inbox.make_folder()
        self.inbox = str(self._inbox)
        self.deliveries = sorted(
            int(name.removeprefix("delivery="))
            for name in self._waiting.find("delivery=*")
        )
        self._delivered = 0

    @classmethod
    def in_arrival_order(
        cls, requests: DataFrame, num_batches: int, directory: str
    ) -> StreamReplay:
        """Split requests into batches of roughly equal size, ordered by `received_at`."""
        received_micros = unix_micros("received_at")
        bounds = (
            requests.select(
                percentile_approx(
                    received_micros, [i / num_batches for i in range(num_batches)]
                )
            ).first()[0]
            or []
        )
        batch_number = sum(
            ((received_micros >= bound).cast("int") for bound in bounds[1:]), lit(0)
        )
        return cls(repartition_for_parallelism(requests), batch_number, directory)

    @classmethod
    def out_of_order(
        cls, rows: DataFrame, hash_column: str, num_batches: int, directory: str
    ) -> StreamReplay:
        """Hash-partition rows by a column into batches of roughly equal size, each spanning the whole time range."""
        return cls(
            repartition_for_parallelism(rows),
            pmod(xxhash64(hash_column), lit(num_batches)),
            directory,
        )

    def deliver_next(self) -> bool:
        """Move the next batch into `inbox`. Returns False if none is left."""
        if self._delivered == len(self.deliveries):
            return False
        batch_number = self.deliveries[self._delivered]
        if not (self._waiting / f"delivery={batch_number}").move_to(
            self._inbox / f"delivery-{batch_number}"
        ):
            raise FileExistsError(f"{self._inbox} has delivery {batch_number} already")
        self._delivered += 1
        return True

    def stream(self) -> DataFrame:
        """Read `inbox` as a stream with the source table's schema."""
        return stream_input(self._spark, self.inbox, self._schema)

    def step(self, start_job: StartJob, *job_args) -> None:
        """Deliver the next batch, if any, and run the job from its checkpoint for that single micro-batch."""
        if self.deliver_next():
            start_job(self.stream(), *job_args, trigger_seconds=None).awaitTermination()

    def run(self, start_job: StartJob, *job_args) -> None:
        """Start the job from its checkpoint and deliver all remaining batches while it runs, one per micro-batch."""
        with running(start_job(self.stream(), *job_args, trigger_seconds=0)) as query:
            query.processAllAvailable()
            while self.deliver_next():
                query.processAllAvailable()

    def run_with_restart(self, start_job: StartJob, *job_args) -> None:
        """Like `run`, but stop the job after the first batch and restart it for the rest."""
        self.step(start_job, *job_args)
        self.run(start_job, *job_args)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it when the block exits."""
    try:
        yield query
    finally:
        query.stop()
