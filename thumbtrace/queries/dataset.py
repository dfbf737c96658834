"""Access to the tables in a data directory, with scratch copies for jobs to modify."""

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thumbtrace import schemas
from thumbtrace.sources.inputs import read_input, read_traces
from thumbtrace.sources.scratch import Scratch
from thumbtrace.sources.tables import FeedbackTable, Table, TraceIndex

# Fixed reference time for lookback and retention windows, so that query results are reproducible.
AS_OF_CONF_KEY = "spark.thumbtrace.asOf"
DEFAULT_AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)

_OWNED_TABLES = {"feedback": FeedbackTable, "trace_index": TraceIndex}


def _table_property(name: str, schema: StructType | None = None) -> cached_property:
    return cached_property(lambda dataset: dataset.read(name, schema))


class Dataset:
    """Tables stored as Parquet files or directories at `<data_dir>/<name>.parquet`.

    A job-managed table at `<data_dir>/feedback` or `<data_dir>/trace_index` takes precedence if it exists. Trace log
    schemas vary, so they are inferred from the files.
    """

    submissions: DataFrame = _table_property("submissions", schemas.SUBMISSIONS_SCHEMA)
    submission_deliveries: DataFrame = _table_property(
        "submission_deliveries", schemas.SUBMISSION_BATCHES_SCHEMA
    )
    raw_requests: DataFrame = _table_property(
        "raw_requests", schemas.RAW_REQUESTS_SCHEMA
    )
    feedback: DataFrame = _table_property("feedback", schemas.FEEDBACK_SCHEMA)
    traces: DataFrame = _table_property("traces")
    trace_archive: DataFrame = _table_property("trace_archive")
    trace_index: DataFrame = _table_property("trace_index", schemas.TRACE_INDEX_SCHEMA)
    purge_requests: DataFrame = _table_property(
        "purge_requests", schemas.PURGE_REQUESTS_SCHEMA
    )
    service_logs: DataFrame = _table_property(
        "service_logs", schemas.SERVICE_LOGS_SCHEMA
    )

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.as_of = datetime.fromisoformat(
            spark.conf.get(AS_OF_CONF_KEY, DEFAULT_AS_OF.isoformat())
        )
        self._data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the path of the named Parquet table."""
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the named table. A Parquet table is treated as a trace log if no schema is given."""
        if owned_table := self._owned(name):
            return owned_table.read()
        return (
            read_input(self.spark, self.path(name), schema)
            if schema
            else read_traces(self.spark, self.path(name))
        )

    @cached_property
    def scratch(self) -> Scratch:
        """This run's scratch directory. It is not cleaned up because the returned DataFrame reads from it."""
        return Scratch(self.spark)

    @cached_property
    def feedback_copy(self) -> FeedbackTable:
        """A working copy of the feedback table that jobs can modify without affecting the source."""
        return self._working_copy("feedback")

    @cached_property
    def index_copy(self) -> TraceIndex:
        """A working copy of the trace index that jobs can modify without affecting the source."""
        return self._working_copy("trace_index")

    def _owned(self, name: str) -> Table | None:
        if name not in _OWNED_TABLES:
            return None
        table = _OWNED_TABLES[name](self.spark, f"{self._data_dir}/{name}")
        return table if table.exists() else None

    def _working_copy(self, name: str) -> Table:
        source_path = self.path(name)
        owned_table = self._owned(name)
        if owned_table:
            source_path = self.scratch.path(f"{name}.parquet")
            owned_table.read().write.parquet(source_path)
        table_copy = _OWNED_TABLES[name](self.spark, self.scratch.path(name))
        table_copy.adopt(source_path)
        return table_copy
