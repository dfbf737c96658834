"""DataFrame helpers shared by the LLM operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnotnull,
    row_number,
    struct,
    transform,
    translate,
)

from thumbtrace.llm.arrays import CHUNK_BYTES
from thumbtrace.sources.filesystem import StoragePath
from thumbtrace.sources.scratch import Scratch

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_GROUP_BYTES = 128 << 20


def read_parquet_parallel(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table. A single file no larger than a row group is repartitioned to avoid running as one task."""
    fs, path = StoragePath(spark, location).hadoop()
    df = spark.read.parquet(location)
    status = fs.getFileStatus(path)
    num_partitions = min(
        status.getLen() // CHUNK_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if status.isFile()
        and num_partitions > 1
        and status.getLen() <= _ROW_GROUP_BYTES
        else df
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `CHUNK_BYTES`, unless the session already sets a limit.

    By default a batch holds 10,000 rows regardless of their size, and both the JVM and Python keep several copies.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(CHUNK_BYTES))


class Checkpoints(Scratch):
    """Materializes intermediate results to shared storage and cleans up their shuffle files after each write.

    A multi-step operator therefore only needs enough local disk for its largest step.
    """

    codec = None

    def keep(self, rows: DataFrame) -> DataFrame:
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        self.spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            return super().keep(rows)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def deduplicate_by_id(rows: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest `order_cols` values for each ID.

    IDs are nearly always unique, so checking the ID column first usually avoids shuffling the full rows.
    """
    rows = rows.filter(isnotnull(id_col))
    if not rows.groupBy(id_col).count().filter("count > 1").count():
        return rows
    window_spec = Window.partitionBy(f"row.{id_col}").orderBy(
        *(desc(f"row.{name}") for name in order_cols)
    )
    return (
        nest_columns(rows)
        .withColumn("place", row_number().over(window_spec))
        .filter("place = 1")
        .select("row.*")
    )


def repartition_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce partitions of small but compute-heavy rows."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def nest_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `temp_cols` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unnest_columns(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns nested in `row` and add `outputs`, replacing any column with the same name."""
    names = rows.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in outputs else name: col("row")[name]
        for name in names
    }
    return rows.select(
        *(value.alias(name) for name, value in (input_cols | outputs).items())
    )


def with_struct_fields(rows: DataFrame, outputs: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column with the same name."""
    nested = nest_columns(rows, outputs=outputs)
    return unnest_columns(
        nested,
        **{
            name: col("outputs")[name]
            for name in nested.schema["outputs"].dataType.names
        },
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated for each element."""
    return transform(array(value), lambda x: func(x))[0]


def lowercase_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
