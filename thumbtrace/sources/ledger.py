"""Rate limit state persisted between runs: the event-time clock and the admissions that still count toward a quota."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from thumbtrace.functions.times import SECOND
from thumbtrace.schemas import QUOTA_USAGE_SCHEMA
from thumbtrace.sources.filesystem import StoragePath
from thumbtrace.sources.inputs import create_empty_df
from thumbtrace.sources.scratch import Scratch


class QuotaState(NamedTuple):
    """The latest arrival time seen (`clock`, in microseconds) and the quota usage within one window of it (`spent`)."""

    clock: int | None
    spent: DataFrame


class QuotaStateStore:
    """Stores quota state under the output table. A run writes its snapshot last, so it doubles as a commit marker.

    Keeping the state in a table lets a micro-batch reuse the batch rate limiter, which splits hot keys and chains
    multiple tiers. Per-key group state supports neither, and is not available to scheduled batch runs.
    """

    def __init__(self, spark: SparkSession, table: str) -> None:
        self._spark = spark
        self._root = StoragePath(spark, table) / "quota_ledger"

    def is_done(self, run_number: int) -> bool:
        """Return whether the run has committed all its writes. Run numbers start at 1."""
        return run_number == 0 or self._entry(run_number).exists()

    def after(self, run_number: int) -> QuotaState:
        """Load the state committed by the given run."""
        if run_number == 0:
            return QuotaState(None, create_empty_df(self._spark, QUOTA_USAGE_SCHEMA))
        snapshot_path = self._entry(run_number)
        usage_df = self._spark.read.schema(QUOTA_USAGE_SCHEMA).parquet(
            str(snapshot_path)
        )
        return QuotaState(json.loads((snapshot_path / "_clock").read_text()), usage_df)

    def close(
        self,
        run_number: int,
        admissions: DataFrame,
        clock: int | None,
        window_seconds: int | None,
    ) -> None:
        """Commit a run's state: add its admissions and, if a window is set, evict those expired as of `clock`."""
        usage_df = self.after(run_number - 1).spent.unionByName(admissions)
        if clock is not None and window_seconds:
            usage_df = usage_df.filter(
                col("judged_at")
                >= timestamp_micros(lit(clock - window_seconds * SECOND))
            )
        with Scratch(self._spark, f"{self._root}/_unfinished") as scratch:
            staging_path = StoragePath(self._spark, scratch.path("_entry"))
            usage_df.write.parquet(str(staging_path))
            (staging_path / "_clock").write_text(json.dumps(clock))
            if not staging_path.move_to(self._entry(run_number)):
                raise FileExistsError(
                    f"another job has closed run {run_number} in {self._root}"
                )

    def superseded(self) -> list[str]:
        """Return the paths of the snapshots that later runs no longer need."""
        return [str(self._root / name) for name in self._root.find("run=*")[:-1]]

    def _entry(self, run_number: int) -> StoragePath:
        return self._root / f"run={run_number:010d}"
