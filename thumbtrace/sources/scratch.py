"""Intermediate results, materialized in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from thumbtrace.sources.filesystem import StoragePath

# The jobs mostly write ids and hashes, which zstd compresses well and the default codec does not.
CODEC = "zstd"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session in one process may go without that setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_root()


@cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="thumbtrace-")


class Scratch:
    """A unique directory for one run, under `parent` or, by default, the checkpoint directory.

    When used as a context manager, the directory is deleted on exit. Otherwise it is left in place, which is required
    while a DataFrame returned to the caller still reads from it.
    """

    codec: str | None = CODEC

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self.spark = spark
        self._folder = (
            StoragePath(spark, parent or get_checkpoint_root(spark))
            / f"thumbtrace-{uuid4().hex}"
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, hadoop_path = self._folder.hadoop()
        fs.delete(hadoop_path, True)

    def path(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return str(self._folder / name)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows to Parquet and read them back.

        This truncates lineage, enables column pruning downstream, and gives the optimizer accurate size statistics
        for choosing between a broadcast join and a shuffle join.
        """
        location = self.path(uuid4().hex)
        rows.write.parquet(location, compression=self.codec)
        return self.spark.read.schema(rows.schema).parquet(location)

    def keep_bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like `keep`, but bucket by `key` so that later joins on it shuffle only the other side.

        Input from `repartition(num_buckets, key)` produces one file per bucket. Spark supports bucketing only for
        catalog tables, so the files are registered as a table until the returned DataFrame has been resolved.
        """
        table_name = f"thumbtrace_{uuid4().hex}"
        writer = rows.write.bucketBy(num_buckets, key).sortBy(key)
        try:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=(self._folder / table_name).absolute(),
                compression=self.codec,
            )
            return self.spark.read.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def keep_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `keep`, but also return aggregate metrics observed during the same pass."""
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        return materialized_df, observation.get

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like `keep`, but also return the row count."""
        materialized_df, metrics = self.keep_measured(rows, row_count=count("*"))
        return materialized_df, metrics["row_count"]
